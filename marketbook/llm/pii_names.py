"""Word lists for distinguishing person names from other capitalised phrases."""

TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Sir")

# Common given names in several languages.
GIVEN_NAMES = tuple(
    """Aaron Adam Ahmed Aisha Alan Alex Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Ann Anna Anne Anthony
    Antonio Barbara Ben Brian Carlos Carmen Carol Catherine Charles Chris Christopher Claire Daniel David Deborah Diana
    Edward Elena Elizabeth Emily Emma Eric Eva Fatima Frank Gary George Giulia Hannah Hans Helen Henry Hiroshi Ibrahim
    Isabel Ivan Jack Jacob James Jan Jane Jason Jean Jennifer Jessica John Jonathan Jorge Jose Joseph Joshua José Juan
    Julia Karen Kate Kevin Laura Linda Lisa Lucas Lucy Luis Manuel Marco Margaret Maria Marie Mark Martin Mary Matthew
    Mei Melissa Michael Michelle Miguel Mohammed Muhammad Nancy Natalia Nicholas Nicole Olga Oliver Olivia Omar Patricia
    Patrick Paul Pedro Peter Pierre Priya Rachel Rahul Raj Rebecca Richard Robert Ryan Sam Samuel Sandra Sara Sarah
    Scott Sergei Sofia Sophie Stephanie Stephen Steven Susan Thomas Tim Tom Wei William Yuki Yusuf""".split()
)

# Words that mark a capitalised phrase as the name of a place, organisation or product.
NON_PERSON_WORDS = tuple(
    """Act Airport Avenue Bank Bridge Center Centre Church City College Company Council County Court Day Department
    Drive Foundation Group Hospital Hotel Inc Institute Island Lake Lane Library License Ltd Museum Office Park Policy
    Prize River Road School Service Services Square Station Street Support Team University Way""".split()
)
