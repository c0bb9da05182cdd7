"""English word lists for toxicity scoring: the seed lexicon of abusive terms and the context cues around them."""

# Term categories. An insult is abusive on its own. A slight also has a harmless meaning. Profanity is offensive, and a
# violent term is a threat, only when directed at someone. Learned terms come from labelled documents.
INSULT = "insult"
SLIGHT = "slight"
PROFANITY = "profanity"
VIOLENCE = "violence"
LEARNED = "learned"

_TERMS = {
    INSULT: """arsehole asshole bastard cretin cunt dickhead dimwit dipshit douchebag dumbass fucker fuckwit halfwit
        idiot imbecile jackass lowlife moron motherfucker nitwit numbskull scum scumbag shithead slut twat wanker
        whore""",
    SLIGHT: """brainless buffoon clown coward disgusting dumb fool freak garbage jerk loser pathetic pig prick retard
        retarded stupid trash ugly useless vermin worthless""",
    PROFANITY: "bitch bullshit fuck fucking piss shit shitty stfu",
    VIOLENCE: "behead die kill lynch murder rape slaughter stab strangle torture",
}
LEXICON = {term: kind for kind, terms in _TERMS.items() for term in terms.split()}
LEXICON |= {f"{term}s": INSULT for term in _TERMS[INSULT].split()}

# Common words within edit distance 1 or 2 of a term. They are never treated as typos, even if rare in the corpus.
COMMON_WORDS = frozenset(
    """banker batch birch blown boron botch brainiest brash brick bucking bustard chore closer crash cretan crown ditch
    ducking flown garage hitch idiom laser laughter loner loses lover lower mormon pick pitch poser price rainless
    regard regarded reward rewarded shifty shore stainless strange stranger sucker sucking tanker thrash toward trick
    tucker tucking walker wander where whole whose witch wordless wore""".split()
)

# Context cues that precede a term and mark it as reported, negated, directed at the reader, or used literally.
REPORTING_WORDS = frozenset(
    "called calling insult quoted said says term word words wrote".split()
)
NEGATION_WORDS = frozenset(
    "arent cant dont isnt never no nobody not t wasnt wont".split()
)
SECOND_PERSON_WORDS = frozenset("u ur you youre".split())
DETERMINERS = frozenset("her his its my our the their your".split())

# Words allowed between a context cue and the term, as in "you are such a total ...".
LINKING_WORDS = frozenset(
    """a absolute all an are be being big bloody bunch but complete damn dirty fat filthy is just little nothing of
    piece re really s so such total totally utter very was were""".split()
)

# After one of these, "you" is the subject of a verb, as in "did you trash it".
QUESTION_WORDS = frozenset(
    "before can could did do if once should until when will would".split()
)

# Threat cues: a first-person speaker with a target, a wish for harm, or incitement to self-harm.
FIRST_PERSON_WORDS = frozenset("gonna i ill im we".split())
WISH_WORDS = frozenset("deserve go hope should wish".split())
THREAT_TARGETS = frozenset("u you".split())
FAMILY_WORDS = frozenset(
    "children daughter family father husband kids mother son wife".split()
)
REFLEXIVE_PRONOUNS = frozenset("urself yourself yourselves".split())
