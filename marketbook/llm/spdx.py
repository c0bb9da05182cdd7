"""Reading SPDX licence expressions, such as `(MIT OR Apache-2.0) AND BSD-3-Clause`, as SQL over lower-case text."""

from marketbook.functions.sql import let
from marketbook.llm.license_texts import PROPRIETARY, UNKNOWN

# Regex matching the SPDX identifiers of each license family.
IDENTIFIER_PATTERNS = {
    "mit": "mit(-.+)?|x11",
    "apache": "apache-.+",
    "bsd": "0bsd|bsd-.+",
    "mpl": "mpl-.+",
    "gpl": "gpl-.+",
    "lgpl": "lgpl-.+",
    "agpl": "agpl-.+",
    "cc-by": "cc-by-[0-9].*",
    "cc-by-sa": "cc-by-sa-.+",
    "cc-by-nc": "cc-by-nc-.+",
    "cc-by-nd": "cc-by-nd-.+",
    "public-domain": "cc0-.+|unlicense",
    PROPRIETARY: "licenseref-proprietary.*|unlicensed",
}

_OPERAND_PATTERN = r"[( \t]*+[a-z0-9][a-z0-9.+:-]*+[) \t]*+"
TAG_PATTERN = rf"spdx-license-identifier:({_OPERAND_PATTERN}(?:(?:and|or|with)(?=[( \t]){_OPERAND_PATTERN})*+)"

# Parser state per nesting level: families required by all completed OR branches (`common`) and the current one (`own`).
_INITIAL_STACK_FRAME = (
    "(CAST(NULL AS array<string>) AS common, CAST(array() AS array<string>) AS own)"
)


def _tokenize_expression(expression: str) -> str:
    """Build SQL that tokenizes an expression into parentheses, `or` and license families, ignoring WITH exceptions."""
    family_cases = " ".join(
        rf"WHEN token RLIKE r'^({pattern})\.?$' THEN '{family}'"
        for family, pattern in IDENTIFIER_PATTERNS.items()
    )
    stripped_expr = rf"regexp_replace({expression}, r'(?<=[) \t])(with[ \t]++[^() \t]++|and(?=[( \t]))', '')"
    token_expr = f"CASE WHEN token IN ('(', ')', 'or') THEN token {family_cases} ELSE '{UNKNOWN}' END"
    return rf"transform(regexp_extract_all({stripped_expr}, r'[()]|[^() \t]+', 0), token -> {token_expr})"


def _required_families(tokens: str) -> str:
    """Build SQL that uses a stack to find the families required by every OR branch. Tolerates unbalanced parentheses."""

    def evaluate_frame(frame: str) -> str:
        return f"array_intersect(coalesce({frame}.common, {frame}.own), {frame}.own)"

    def replace_top_frames(n_frames: int, common: str, current: str) -> str:
        return f"array(({common} AS common, {current} AS own)) || slice(stack, {n_frames + 1}, size(stack))"

    popped_stack = replace_top_frames(
        2, "stack[1].common", f"array_union(stack[1].own, {evaluate_frame('stack[0]')})"
    )
    step_expr = f"""CASE token
        WHEN '(' THEN array({_INITIAL_STACK_FRAME}) || stack
        WHEN ')' THEN if(size(stack) > 1, {popped_stack}, stack)
        WHEN 'or' THEN {replace_top_frames(1, evaluate_frame("stack[0]"), f"{_INITIAL_STACK_FRAME}.own")}
        ELSE {replace_top_frames(1, "stack[0].common", "array_union(stack[0].own, array(token))")} END"""
    padded_tokens = (
        f"{tokens} || transform(filter({tokens}, token -> token = '('), token -> ')')"
    )
    return f"aggregate({padded_tokens}, array({_INITIAL_STACK_FRAME}), (stack, token) -> {step_expr}, stack -> {evaluate_frame('stack[0]')})"


def extract_license_families(text: str) -> str:
    """Build SQL that extracts each license `family` from SPDX tags and flags it `required` if every OR branch needs it."""
    families_expr = "array_except(tokens, array('(', ')', 'or'))"
    findings_expr = f"transform({families_expr}, family -> (family AS family, array_contains(needed, family) AS required))"
    per_tag_expr = let(
        "tokens",
        _tokenize_expression("tag"),
        let("needed", _required_families("tokens"), findings_expr),
    )
    return f"array_distinct(flatten(transform(regexp_extract_all({text}, r'{TAG_PATTERN}', 1), tag -> {per_tag_expr})))"
