"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), using regexes with counted quantifiers.

Each text is split at two points and its middle is moved to the end, which trains a left-to-right model to infill.
``regexp_count`` gives the number of units in the text, and the split points ``a <= b`` come from a hash of the document
ID. A per-row pattern ``(unit{a}+)(unit{b-a}+)(.*+)`` then captures prefix, middle and suffix in one match, and the
replacement string reorders them and inserts the sentinel tokens.

Possessive quantifiers keep no backtracking state, so matching takes linear time and constant stack space regardless of
text length. The whole transformation is a single JVM projection, with no Python UDF or shuffle.
"""

from dataclasses import dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm.frames import unwrap_documents, valid_utf8_text

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Texts are split only at unit boundaries. A word includes its trailing whitespace, and a line its newline.
CODE_POINT = r"(?s:.)"
WORD = r"\s*+\S++\s*+|\s++"
LINE = r"[^\n]*+\n|[^\n]++"

# ``regexp_count`` holds all matches in memory, so count units in chunks of this size and then add the remainder.
_STRIDE = 64


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede the three segments.

    No token may contain another or end with the start of any token, so splitting a text cannot accidentally form one.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        has_nested = any(inner in outer for inner, outer in permutations(self.all, 2))
        pairs = product(self.all, repeat=2)
        if has_nested or any(
            first.endswith(second[:size])
            for first, second in pairs
            for size in range(1, len(second))
        ):
            raise ValueError(
                f"the sentinels {self.all} overlap, so a text could not be restored"
            )

    @property
    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def apply_fill_in_middle(
    docs_df: DataFrame,
    unit: str = CODE_POINT,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Rewrite ``text`` for infilling, and add ``form`` (the FIM format) and ``n_units`` (the original unit count).

    About ``percent`` of the documents are transformed. Of those, ``spm_percent`` use suffix-prefix-middle order
    (``spm``) and the rest prefix-suffix-middle (``psm``). Any segment may be empty. ``unit`` is a Java regex that
    matches at least one character and has no capturing group or lookbehind. Any character where it doesn't match counts
    as a separate unit.

    Texts that are null, empty or already contain a sentinel stay ``plain``; null becomes an empty string. Sampling
    depends only on ``seed`` and ``doc_id``, so duplicate rows give identical output. If the ID is null, the text is
    hashed instead.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError(f"{percent} and {spm_percent} must both be percentages")
    if unit not in (CODE_POINT, WORD, LINE):
        unit = _make_exhaustive_pattern(docs_df.sparkSession, unit)
    text, n_units = F.col("text"), F.col("n_units")
    hash_input = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc.doc_id").cast("string"), text)
    )
    wrapped_df = docs_df.select(
        F.struct("*").alias("doc"), valid_utf8_text().alias("text")
    )
    counted_df = wrapped_df.withColumns(
        {"n_units": count_units(text, unit), "digest": F.sha2(hash_input, 256)}
    )

    rand_a, rand_b, rand_fim, rand_spm = (
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    )
    split_points = rand_a % (n_units + 1), rand_b % (n_units + 1)
    has_sentinel = (
        text.contains(sentinels.prefix)
        | text.contains(sentinels.suffix)
        | text.contains(sentinels.middle)
    )
    form = F.when(
        (n_units == 0) | (rand_fim % 100 >= percent) | has_sentinel, PLAIN
    ).when(rand_spm % 100 < spm_percent, SPM)
    splits_df = counted_df.withColumns(
        {
            "a": F.least(*split_points),
            "b": F.greatest(*split_points),
            "form": form.otherwise(PSM),
        }
    )

    pattern = F.concat(
        F.lit(r"\A"),
        _build_capture_group(unit, F.col("a")),
        _build_capture_group(unit, F.expr("b - a")),
        F.lit("((?s:.*+))"),
    )
    prefix, suffix, middle = (
        token.replace("\\", r"\\").replace("$", r"\$") + f"${group}"
        for token, group in zip(sentinels.all, (1, 3, 2))
    )
    replacement = F.when(F.col("form") == SPM, suffix + prefix + middle).otherwise(
        prefix + suffix + middle
    )
    fim_text = F.when(F.col("form") == PLAIN, text).otherwise(
        F.regexp_replace(text, pattern, replacement)
    )
    return unwrap_documents(
        splits_df, text=fim_text, form=F.col("form"), n_units=n_units
    )


def count_units(text: Column, unit: str = CODE_POINT) -> Column:
    """Count the units in a text. Consecutive matches of ``unit`` must cover the text without gaps."""
    chunk_pattern = f"(?:{unit}){{{_STRIDE}}}+"
    num_chunks = F.regexp_count(text, F.lit(rf"\G{chunk_pattern}")).cast("long")
    return num_chunks * _STRIDE + F.regexp_count(
        F.regexp_replace(text, rf"\A(?:{chunk_pattern})*+", ""), F.lit(unit)
    )


def parse_fim_segments(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Parse ``apply_fill_in_middle`` output into a ``prefix``, ``middle``, ``suffix`` struct; null for plain texts."""
    prefix, suffix, middle = map(F.lit, sentinels.all)
    context, middle_text = (
        F.split_part(text, middle, F.lit(part_num)) for part_num in (1, 2)
    )

    def extract_segment(start_token: Column, stop_token: Column) -> Column:
        return F.split_part(
            F.split_part(context, start_token, F.lit(2)), stop_token, F.lit(1)
        )

    segments = (
        extract_segment(prefix, suffix).alias("prefix"),
        middle_text.alias("middle"),
        extract_segment(suffix, prefix).alias("suffix"),
    )
    return F.when(form != PLAIN, F.struct(*segments))


def restore_original_text(text: Column, segments: Column) -> Column:
    """Invert ``apply_fill_in_middle``, given its output text and the segments from ``parse_fim_segments``."""
    return F.coalesce(
        F.concat(segments["prefix"], segments["middle"], segments["suffix"]), text
    )


def _make_exhaustive_pattern(spark: SparkSession, unit: str) -> str:
    """Validate ``unit`` and add a single-character fallback so that it matches at every position.

    Without the fallback, the per-row pattern could fail to match and leave a text without sentinels.
    """
    matcher = getattr(spark._jvm, "java.util.regex.Pattern").compile(unit).matcher("")
    if matcher.groupCount() or matcher.matches() or "(?<=" in unit or "(?<!" in unit:
        raise ValueError(
            f"the unit {unit} must not capture a group, look behind or match the empty text"
        )
    return f"(?:{unit})|{CODE_POINT}"


def _build_capture_group(unit: str, count: Column) -> Column:
    """Build a regex group that captures exactly ``count`` units."""
    return F.concat(F.lit(f"((?:{unit}){{"), count.cast("string"), F.lit("}+)"))
