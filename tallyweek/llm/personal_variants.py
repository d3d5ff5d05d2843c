"""Data augmentation that helps the span model generalise beyond the regex patterns.

A model trained only on pattern matches learns little else, and classifies any punctuated number as PII.
Each labelled value is therefore also reformatted (a positive) and replaced by non-PII (a hard negative).
"""

import random
import re
from collections.abc import Sequence
from itertools import pairwise

from tallyweek.llm.personal_patterns import Span

Example = tuple[str, list[Span]]

# Common formats that the patterns miss. Each # is a placeholder for a digit.
PHONE_FORMATS = ["(###) ###-####", "###-###-####", "###.###.####"]
OBFUSCATED_AT_SIGNS = [" [at] ", "[at]", " (at) ", "(at)"]
OBFUSCATED_DOT = "[.]"

# Hard negatives that resemble PII: dates, times, ranges, amounts, versions and bracketed text.
NON_PII_FORMATS = [
    *["20##-0#-1#", "1#.0#.19##", "0#/2#/20##", "(19##)", "1#:3#"],
    *["19##-20##", "###-###", "#,###.##", "###.###", "+#.#%", "#.##.#"],
    *["[##]", "[sic]", "(or not)"],
]


def generate_variants(text: str, spans: Sequence[Span]) -> list[Example]:
    """Return one variant with the PII values reformatted and one with them replaced by non-PII values.

    The RNG is seeded with the text, so the result is deterministic. A text with no spans, or with
    overlapping spans, has no variants.
    """
    if not spans or any(
        span.end > next_span.start for span, next_span in pairwise(spans)
    ):
        return []
    rng = random.Random(text)
    reformatted = _replace_spans(
        text,
        spans,
        [_reformat_value(kind, text[start:end], rng) for kind, start, end in spans],
    )
    non_pii_values = [
        " and ".join(
            _fill_random_digits(template, rng)
            for template in rng.sample(NON_PII_FORMATS, 2)
        )
        for _ in spans
    ]
    return [reformatted, (_replace_spans(text, spans, non_pii_values)[0], [])]


def _reformat_value(kind: str, value: str, rng: random.Random) -> str:
    if kind == "phone":
        return _fill_random_digits(rng.choice(PHONE_FORMATS), rng)
    if kind == "email":
        return value.replace("@", rng.choice(OBFUSCATED_AT_SIGNS))
    return value.replace(".", OBFUSCATED_DOT) if kind == "ip" else value


def _fill_random_digits(template: str, rng: random.Random) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), template)


def _replace_spans(
    text: str, spans: Sequence[Span], replacements: Sequence[str]
) -> Example:
    result, new_spans, cursor = "", [], 0
    for (kind, start, end), replacement in zip(spans, replacements, strict=True):
        result += text[cursor:start]
        new_spans.append(Span(kind, len(result), len(result) + len(replacement)))
        result, cursor = result + replacement, end
    return result + text[cursor:], new_spans
