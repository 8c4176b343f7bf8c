"""Finding and redacting personal data, in column expressions only and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and words near a span raise
or lower its score. Each kind is searched on its own: leftmost, without overlaps, and without a second try
inside a match that failed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import bind, byte_slice, prefix_scan, text_outside_spans
from millrace.llm.corpus import text_or_empty, select_texts

MIN_SCORE = 0.5
CONTEXT_BYTES = 40
SUPPORT, DOUBT = 0.35, 0.2
# A number that follows one of these words is less likely to be PII.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "serial",
    "order",
    "invoice",
    "isbn",
    "sku",
)


def passes_luhn(value: Column) -> Column:
    """Check that a value has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(F.length(digits).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return bind(_digits(value), is_valid)


def passes_mod_97(value: Column) -> Column:
    """Check that a value has a valid IBAN length and mod-97 checksum, with letters mapped to 10 through 35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _is_issuable_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    A match of ``pattern`` that passes ``validator`` starts at ``score``. Any of the ``context`` words nearby
    adds ``SUPPORT``, and any of ``DOUBTING_WORDS`` before it takes off ``DOUBT``. Texts that do not match the
    cheaper pattern ``needs`` are not searched.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...] = ()
    validator: Callable[[Column], Column] | None = None
    needs: str = ""

    def spans(self, text: Column, text_bytes: Column, rank: int) -> Column:
        """Return the valid spans, or null if nothing matches. ``rank`` breaks ties between kinds at the same start."""

        def end_offsets(
            matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
        ) -> Column:
            return prefix_scan(
                F.transform(
                    matches,
                    lambda match, i: length_fn(F.get(gaps, i)) + length_fn(match),
                )
            )

        def add_offsets(matches: Column, gaps: Column) -> Column:
            char_ends = end_offsets(matches, gaps, F.length)
            byte_ends = end_offsets(matches, gaps, F.octet_length)
            return F.arrays_zip(matches, char_ends, byte_ends).cast(
                "array<struct<value:string,end:int,byte_end:int>>"
            )

        def build_span(match: Column) -> Column:
            byte_start = match["byte_end"] - F.octet_length(match["value"])
            return F.struct(
                (match["end"] - F.length(match["value"])).alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(self.kind).alias("kind"),
                self._scored(text_bytes, byte_start, match["byte_end"]).alias("score"),
                byte_start.alias("byte_start"),
                match["byte_end"].alias("byte_end"),
            )

        def build_valid_spans(matches: Column) -> Column:
            candidates = bind(
                F.split(text, self.pattern), lambda gaps: add_offsets(matches, gaps)
            )
            if self.validator:
                candidates = F.filter(
                    candidates, lambda match: self.validator(match["value"])
                )
            return F.when(F.size(matches) > 0, F.transform(candidates, build_span))

        return bind(
            F.regexp_extract_all(text, F.lit(self.pattern), 0), build_valid_spans
        )

    def _scored(self, text_bytes: Column, start: Column, end: Column) -> Column:
        before = byte_slice(
            text_bytes, F.greatest(start - CONTEXT_BYTES, F.lit(0)), start
        )
        nearby = F.concat_ws(
            " ", before, byte_slice(text_bytes, end, end + CONTEXT_BYTES)
        )
        score = (
            self.score
            + SUPPORT * _contains_any_word(nearby, self.context)
            - DOUBT * _contains_any_word(before, NEGATIVE_CONTEXT_WORDS)
        )
        return F.round(F.least(score, F.lit(1.0)), 2)


# Patterns are possessive and match only from the start of a run, to avoid backtracking and stack overflow on long runs.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PHONE_WORDS = ("phone", "tel", "telephone", "mobile", "call", "fax")
RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        ("ip", "host", "address"),
        _is_ip_address,
        "[0-9]",
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        0.8,
        ("card", "credit", "debit", "visa"),
        passes_luhn,
        "[0-9]",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _PHONE_WORDS,
        _is_phone_number,
        "[0-9]",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        0.8,
        ("iban", "account", "bank"),
        passes_mod_97,
        "[0-9]",
    ),
    Recognizer(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        ("ssn", "social security"),
        _is_issuable_ssn,
        "[0-9]",
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.3,
        _PHONE_WORDS,
        needs="[0-9]",
    ),
    Recognizer(
        "secret",
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+",
        0.2,
        ("password", "passwd", "secret", "token", "key", "bearer"),
        needs="[0-9]",
    ),
)


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans scoring at least ``min_score``, sorted by start offset and then recognizer order.

    Each has ``kind``, ``score``, ``start`` and ``end`` in code points, and ``byte_start`` and ``byte_end``; ends are
    exclusive. A null or empty text has no spans. By default a valid email, ip, card, phone or iban is always
    reported, while an ssn, local_phone or secret requires a nearby context word.
    """
    text = text_or_empty(text)

    def or_empty(spans: Column) -> Column:
        return F.coalesce(spans, F.array())

    def scan_if(prefilter: str, data: Column) -> Column:
        arrays = (
            or_empty(r.spans(text, data, rank))
            for rank, r in enumerate(recognizers)
            if r.needs == prefilter
        )
        return or_empty(F.when(text.rlike(prefilter), F.concat(*arrays)))

    prefilters = dict.fromkeys(recognizer.needs for recognizer in recognizers)
    spans = bind(
        text.cast("binary"),
        lambda data: F.concat(*(scan_if(prefilter, data) for prefilter in prefilters)),
    )
    accepted_spans = F.sort_array(
        F.filter(spans, lambda span: span["score"] >= min_score)
    )
    return F.transform(accepted_spans, lambda span: span.dropFields("rank"))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``<KIND>``. Overlapping spans are merged and use the first span's kind."""

    def replace_spans(merged: Column) -> Column:
        def append_placeholder(part: Column, i: Column) -> Column:
            return F.concat_ws(
                "",
                part,
                F.concat(F.lit("<"), F.upper(F.get(merged, i)["kind"]), F.lit(">")),
            )

        redacted = F.array_join(
            F.transform(text_outside_spans(text, merged), append_placeholder), ""
        )
        return F.when(F.size(merged) > 0, redacted).otherwise(text)

    return bind(bind(spans, _merge_byte_spans), replace_spans)


def scan_documents(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return doc_id and ``spans`` (see :func:`find_spans`) for every row, including null and duplicate ids."""
    return select_texts(docs).select(
        "doc_id", find_spans("text", recognizers, min_score).alias("spans")
    )


def redact_documents(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact PII in the ``text`` column. Null texts and all other columns are unchanged."""
    return docs.withColumn(
        "text", redact(F.col("text"), find_spans("text", recognizers, min_score))
    )


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Return 1 if the text contains any of ``words`` as a whole word, ignoring case, else 0."""
    alternation = "|".join(rf"\Q{word}\E" for word in words)
    return (
        text.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")
        if words
        else F.lit(0)
    )


def _merge_byte_spans(spans: Column) -> Column:
    def merge(max_ends: Column) -> Column:
        def starts_group(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i)["byte_start"] >= F.get(max_ends, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(spans, lambda _, i: starts_group(i)),
            F.filter(max_ends, lambda _, i: starts_group(i + 1)),
            build_span,
        )

    def build_span(first: Column, end: Column) -> Column:
        return F.struct(
            first["byte_start"].alias("start"),
            end.alias("end"),
            first["kind"].alias("kind"),
        )

    return bind(prefix_scan(spans["byte_end"], F.greatest), merge)
