"""Detect and redact secrets by pairing credential components, using only built-in Spark functions.

A credential has up to three components: an identifier, a secret and an endpoint. Strong matches are reported on their
own. Weak matches, such as user names, URLs or random-looking strings, are common in ordinary text and are reported
only near a complementary component.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunerank.operators.lineage import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SPANS_SCHEMA = "array<struct<kind: string, role: string, start: long, end: long>>"


@dataclass(frozen=True)
class Detector:
    """A rule that selects the leftmost, non-overlapping matches of ``pattern`` that also match ``accept``.

    ``clues`` is an optional substring prefilter. Every match must contain one, so texts with none skip the regex.
    """

    kind: str
    role: str
    pattern: str
    is_strong: bool = False
    accept: str = ""
    clues: tuple[str, ...] = ()

    def may_match(self, text: Column) -> Column:
        passes_prefilter = reduce(
            operator.or_, map(text.contains, self.clues), F.lit(not self.clues)
        )
        return passes_prefilter & text.rlike(self.pattern)


def _make_assignment_detector(
    kind: str, role: str, name_pattern: str, length: str = "1,", is_strong: bool = False
) -> Detector:
    """Build a detector for ``name = value`` assignments whose value length is in the given range."""
    separator = r"""[:=]\x20*["']?"""
    value_char = "[A-Za-z0-9+/_.=-]"
    pattern = rf"""(?i:{name_pattern})["']?\x20*{separator}{value_char}+"""
    return Detector(
        kind,
        role,
        pattern,
        is_strong,
        f"^[^:=]*{separator}{value_char}{{{length}}}$",
        ("=", ":"),
    )


_PASSPHRASE_NAMES = r"\b(?:pwd|pass|passphrase|(?:account|private|signing)_?key)"

STRONG_DETECTORS = (
    _make_assignment_detector(
        "assign", SECRET, "password|passwd|secret|token|api_?key", "6,", is_strong=True
    ),
    Detector(
        "access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", is_strong=True, clues=("AKIA",)
    ),
    Detector("hex", SECRET, "[0-9a-f]{24,}", is_strong=True),
)
WEAK_DETECTORS = (
    _make_assignment_detector("short_password", SECRET, "password|passwd", "1,5"),
    _make_assignment_detector("passphrase", SECRET, _PASSPHRASE_NAMES),
    Detector(
        "random",
        SECRET,
        "[A-Za-z0-9+/]{32,}={0,2}",
        accept="^(?=.*[A-Z])(?=.*[a-z]).*[0-9]",
    ),
    _make_assignment_detector(
        "account",
        IDENTIFIER,
        r"\b(?:user(?:_?name)?|uid|login|(?:client|app|key)_?id|account(?:_?name)?)",
    ),
    Detector("session", IDENTIFIER, "ASIA[A-Z0-9]{16,}", clues=("ASIA",)),
    _make_assignment_detector("host", ENDPOINT, r"\b(?:host(?:name)?|server|endpoint)"),
    Detector(
        "url",
        ENDPOINT,
        "[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]+(?::[0-9]+)?",
        clues=("://",),
    ),
    Detector(
        "url_login",
        SECRET,
        r"(?<=://)[^\s:/@]{1,64}:[^\s/@]{1,128}(?=@)",
        clues=("://",),
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# Masking must cover the whole value regardless of its characters, so match up to the closing quote or whitespace.
_ASSIGNMENT = (
    r"""["']?\x20*[:=]\x20*(?:"(?:[^"\\\n]|\\.)++"|'(?:[^'\\\n]|\\.)++'|\S+)"""
)
_NOT_AN_ATTRIBUTE = (
    r"^(?!(?i:secret|token|api_?key) = [A-Za-z_]+(?:\.[A-Za-z_]+)++(?:$|[(\[]))"
)
_HAS_SIX_CHARACTERS = r"""[^:=]*[:=]\x20*+["']?+.{5}(?!["']?$)"""
_KEY_BLOCK = (
    "-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]{1,40}-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)"
)
MASKING_DETECTORS = (
    Detector(
        "password",
        SECRET,
        "(?i:password|passwd)" + _ASSIGNMENT,
        is_strong=True,
        clues=("=", ":"),
    ),
    Detector(
        "assign",
        SECRET,
        "(?i:secret|token|api_?key)" + _ASSIGNMENT,
        is_strong=True,
        accept=_NOT_AN_ATTRIBUTE + _HAS_SIX_CHARACTERS,
        clues=("=", ":"),
    ),
    Detector("key_block", SECRET, _KEY_BLOCK, is_strong=True, clues=("PRIVATE KEY",)),
    Detector(
        "passphrase", SECRET, f"(?i:{_PASSPHRASE_NAMES}){_ASSIGNMENT}", clues=("=", ":")
    ),
    *(
        replace(detector, is_strong=detector.kind == "access")
        for detector in STRONG_DETECTORS
        if detector.kind != "assign"
    ),
    *(
        detector
        for detector in WEAK_DETECTORS
        if detector.kind not in ("short_password", "passphrase")
    ),
)

BLANK_LINE = r"\n[ \t\r]*\n"


def scan_secrets(
    docs: DataFrame,
    text: str = "text",
    output: str = "secrets",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    scope_break: str = BLANK_LINE,
) -> DataFrame:
    """Add an ``output`` array of ``(kind, role, start, end)`` spans in code points, sorted by start, then detector.

    Strong matches are always reported. A weak match is reported if a complementary match starts in the same scope and
    is within ``reach`` characters. Secrets pair with identifiers or endpoints, and vice versa.

    All rows and columns are preserved, including duplicate rows; an existing ``output`` column is replaced. Texts of
    any length are scanned in full, and null or empty texts get an empty array. Empty input gives empty output. Only
    rows that match a secret or strong pattern are materialized and shuffled; all others pass through.
    """
    trigger_detectors = (
        detector
        for detector in detectors
        if detector.is_strong or detector.role == SECRET
    )
    content = F.coalesce(text, F.lit(""))
    is_candidate = reduce(
        operator.or_, (detector.may_match(content) for detector in trigger_detectors)
    )
    candidates = docs.filter(is_candidate).select(
        F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")
    )
    candidates = materialize(candidates)

    matches = materialize(
        _parts(
            candidates.select("row", F.col("doc")[text].alias("text")),
            detectors,
            scope_break,
        )
    )
    findings = matches.filter("is_strong").unionByName(
        _find_paired_weak_matches(matches, reach)
    )
    sorted_spans = F.expr(
        "array_sort(collect_list(struct(start, detector, struct(kind, role, start, end) AS span))).span"
    )
    spans = findings.groupBy("row").agg(sorted_spans.alias("spans"))

    empty_spans = F.array().cast(SPANS_SCHEMA)
    doc_with_spans = (
        F.col("doc").withField(output, F.coalesce("spans", empty_spans)).alias("doc")
    )
    scanned = (
        candidates.join(spans, "row", "left").select(doc_with_spans).select("doc.*")
    )
    return docs.filter(~is_candidate).withColumn(output, empty_spans).union(scanned)


def redact(text: Column | str, spans: Column | str, mask: str = "[REDACTED]") -> Column:
    """Replace the spans from ``scan_secrets`` with ``mask``, merging overlapping spans. Null text stays null.

    After sorting starts and ends independently, a gap exists wherever a start is at or after the previous end. Gaps
    are sliced from the UTF-32 encoding, whose fixed width allows direct indexing and keeps the runtime linear.
    """

    def mask_spans(utf32_bytes: Column) -> Column:
        def extract_gap(start: Column, stop: Column) -> Column:
            # The decoder strips a leading byte order mark (BOM), so prepend one to preserve any in the text.
            with_bom = F.concat(
                F.unhex(F.lit("0000FEFF")),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (stop - start)),
            )
            return F.when(start <= stop, F.decode(with_bom, "UTF-32"))

        ends, starts = (
            F.sort_array(F.transform(spans, lambda span: span[field]))
            for field in ("end", "start")
        )
        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), ends),
            F.concat(starts, F.array(F.length(text))),
            extract_gap,
        )
        return F.when(utf32_bytes.isNotNull(), F.array_join(gaps, mask))

    return F.transform(
        F.array(F.encode(F.make_valid_utf8(text), "UTF-32")), mask_spans
    )[0]


def redact_secrets(
    docs: DataFrame, text: str = "text", length: str | None = None
) -> DataFrame:
    """Mask the secrets and identifiers that ``MASKING_DETECTORS`` find in ``text``, preserving all rows and columns.

    Assigned values and private keys are masked in full. Bare hex strings, such as commit hashes and checksums, are
    masked only near another credential component. If ``length`` names a column, it is updated with the new character
    count of each changed text. Null and empty texts are unchanged, runtime is linear in text length regardless of the
    number of secrets, duplicate rows are all masked, and empty input gives empty output.
    """
    spans_col = "_" * (1 + max(map(len, docs.columns)))
    sensitive_spans = F.filter(spans_col, lambda span: span["role"] != ENDPOINT)
    has_findings = F.size(spans_col) > 0
    scanned = scan_secrets(docs, text, spans_col, MASKING_DETECTORS)
    masked = scanned.withColumn(
        text, F.when(has_findings, redact(text, sensitive_spans)).otherwise(F.col(text))
    )
    if length:
        masked = masked.withColumn(
            length, F.when(has_findings, F.length(text)).otherwise(F.col(length))
        )
    return masked.drop(spans_col)


def _parts(
    texts: DataFrame, detectors: Sequence[Detector], scope_break: str
) -> DataFrame:
    """Return the accepted matches for each ``row``, with their offsets and ``scope`` index.

    Spark's regex extraction does not return offsets. Splitting on a pattern gives the gaps between its matches,
    so a running sum of gap and match lengths recovers every offset in a single pass.
    """
    all_detectors = [*detectors, Detector("break", "break", scope_break)]

    def extract_segments(detector_index: int, detector: Detector) -> Column:
        def build_segment(match: Column, gap: Column) -> Column:
            lengths = F.length(gap).alias("gap"), F.length(match).alias("length")
            return F.struct(
                F.lit(detector_index).alias("detector"),
                *lengths,
                match.rlike(detector.accept).alias("is_accepted"),
            )

        matches = F.regexp_extract_all("text", F.lit(detector.pattern), 0)
        return F.zip_with(matches, F.split("text", detector.pattern), build_segment)

    def get_detector_field(field: str) -> Column:
        return F.lit([getattr(detector, field) for detector in all_detectors])[
            F.col("detector")
        ].alias(field)

    segments = F.concat(
        *(
            extract_segments(detector_index, detector)
            for detector_index, detector in enumerate(all_detectors)
        )
    )
    exploded = (
        texts.select("row", F.posexplode(segments))
        .select("row", "pos", "col.*")
        .repartition("row")
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "detector").orderBy("pos")
    )
    with_offsets = (
        exploded.withColumn("end", end)
        .filter("is_accepted")
        .withColumn("start", F.expr("end - length"))
    )
    is_break = F.col("detector") == len(detectors)
    with_scope = with_offsets.withColumn(
        "scope", F.count_if(is_break).over(Window.partitionBy("row").orderBy("start"))
    )
    fields = map(get_detector_field, ("kind", "role", "is_strong"))
    return with_scope.filter(~is_break).select(
        "row", "scope", "start", "end", "detector", *fields
    )


def _find_paired_weak_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Return the weak matches that have a complementary match within ``reach`` characters.

    The range join is implemented as an equi-join on bins of ``reach + 1`` characters. Each bin holds few matches, so
    the cost stays linear even for a file that contains only credentials.
    """

    def explode_bins(margin: int) -> Column:
        return F.expr(
            f"explode(sequence((start - {margin}) DIV {reach + 1}, (end + {margin}) DIV {reach + 1}))"
        )

    weak = (
        matches.filter("NOT is_strong")
        .withColumn("cell", explode_bins(reach))
        .alias("weak")
    )
    other = matches.withColumn("cell", explode_bins(0)).alias("other")
    join_condition = F.expr(
        "weak.row = other.row AND weak.scope = other.scope AND weak.cell = other.cell"
        f" AND other.start <= weak.end + {reach} AND weak.start <= other.end + {reach}"
        f" AND (weak.role = '{SECRET}') <> (other.role = '{SECRET}')"
    )
    return weak.join(other, join_condition, "left_semi").drop("cell").distinct()
