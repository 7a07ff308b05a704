"""Test secret and license scans against reference regexes, plus proximity rules, redaction and fuzzy matching."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_data_dir,
    documents,
    read_table_tuples,
)
from tunerank.llm import queries
from tunerank.llm.credentials import (
    BLANK_LINE,
    DETECTORS,
    SECRET,
    redact,
    redact_secrets,
    scan_secrets,
)
from tunerank.llm.license_templates import NOTICES
from tunerank.llm.licenses import scan_licenses

# All credentials in this module are fake test values.
ACCESS_ID = "AKIA" + "TEST" * 4
RANDOM_KEY = "Made0Up/" * 5
DIGITS = "0123abcd" * 4

ASSIGN = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def generate_random_texts(fragments, count=150):
    rng = random.Random(5)
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]


def reference_strong_matches(doc_id, text):
    matches = {
        "assign": [match for match in ASSIGN.finditer(text) if len(match[2]) >= 6],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    spans = sorted(
        ((kind, *match.span()) for kind in matches for match in matches[kind]),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        doc_id,
        *map(len, matches.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def reference_secret_spans(text, max_distance):
    """Return the expected secret spans by comparing all candidate matches pairwise."""
    paragraph_breaks = [match.start() for match in re.finditer(BLANK_LINE, text)]
    candidates = [
        (
            detector,
            *match.span(),
            sum(offset <= match.start() for offset in paragraph_breaks),
        )
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.accept, match[0])
    ]

    def has_nearby_counterpart(detector, start, end, paragraph):
        counterparts = (
            span
            for span in candidates
            if (span[0].role == SECRET) != (detector.role == SECRET)
            and span[3] == paragraph
        )
        return any(
            max(other_start - end, start - other_end) <= max_distance
            for _, other_start, other_end, _ in counterparts
        )

    reported = sorted(
        (
            span
            for span in candidates
            if span[0].is_strong or has_nearby_counterpart(*span)
        ),
        key=lambda span: span[1],
    )
    return [
        (detector.kind, detector.role, start, end)
        for detector, start, end, _ in reported
    ]


def reference_license_report(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    phrases = [(phrase.split(), label) for phrase, label in LICENSES.items()]
    matches = [
        (i, label)
        for i in range(len(words))
        for ngram, label in phrases
        if words[i : i + len(ngram)] == ngram
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def make_edge_case_rows(data_dir, texts):
    corpus = [text for (text,) in read_table_tuples(data_dir, "documents", "text")]
    return [
        *enumerate([*EDGE_CASE_TEXTS, *corpus, *texts]),
        (None, texts[0]),
        (0, texts[0]),
        (0, texts[0]),
    ]


@pytest.mark.overlap
def test_strong_secrets_match_regular_expressions(spark, small_dir, tmp_path):
    fragments = [
        "ToKen",
        "toKen",
        "api_key",
        "passwd",
        *"=: '\"😀é\n",
        "abc",
        "AKIA",
        ACCESS_ID,
        DIGITS,
        DIGITS[:23],
    ]
    texts = [
        f"😀 token = '{DIGITS}'",
        "token: token: abcdefg",
        f"secret={DIGITS} " * 3000,
        *generate_random_texts(fragments),
    ]
    rows = make_edge_case_rows(small_dir, texts)
    report = queries.secret_report(
        spark, create_data_dir(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert Counter(row[:5] for row in report) == Counter(
        reference_strong_matches(doc_id, text or "") for doc_id, text in rows
    )
    for row in report:
        strong_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.startswith(("assign:", "access:", "hex:"))
        )
        assert hashlib.sha256(strong_spans.encode()).hexdigest() == row.base_sha256


@pytest.mark.overlap
def test_weak_matches_require_nearby_counterpart_in_same_paragraph(spark):
    cases = {
        RANDOM_KEY: [],
        "user=ann at https://db.example.com": [],
        f"{RANDOM_KEY} {RANDOM_KEY}": [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": ["access", "random"],
        f"{ACCESS_ID}\n \n{RANDOM_KEY}": ["access"],
        f"{RANDOM_KEY}{' ' * 200}{ACCESS_ID}": ["random", "access"],
        f"{RANDOM_KEY}{' ' * 201}{ACCESS_ID}": ["access"],
        "Server=db.example.com;Uid=ann;Pwd=x1;": ["host", "account", "passphrase"],
        "postgres://ann:made-up@db.example.com/shop": ["url", "url_login"],
    }
    docs = documents(spark, enumerate(cases))
    scanned_df = scan_secrets(docs, output="spans")
    assert scanned_df.columns == docs.columns
    assert {
        row.text: [span.kind for span in row.spans] for row in scanned_df.collect()
    } == cases


@pytest.mark.overlap
@pytest.mark.parametrize("reach", [3, 200])
def test_proximity_detection_matches_brute_force(spark, reach):
    fragments = [
        ACCESS_ID,
        RANDOM_KEY,
        DIGITS,
        " user=ann ",
        " pwd: x1",
        " password=abc ",
        " host=db ",
        " ftp://a:b@c ",
    ]
    texts = generate_random_texts(
        [*fragments, "\n\n", "\n \n", "\n", " 😀 ", " " * 3, " " * 100, " " * 197], 400
    )
    scanned_rows = (
        scan_secrets(documents(spark, enumerate(texts)), reach=reach)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.secrets for row in scanned_rows] == [
        reference_secret_spans(text, reach) for text in texts
    ]


@pytest.mark.overlap
def test_redaction_merges_overlapping_spans_and_preserves_rows(spark):
    texts = [
        f"😀 token={DIGITS}x and {ACCESS_ID} at https://example.com.",
        *EDGE_CASE_TEXTS,
    ]
    expected = "😀 [REDACTED] and [REDACTED] at https://example.com."
    docs = documents(
        spark, [(1, text, -1) for text in (texts[0], *texts)], "n_chars long"
    )
    redacted_df = redact_secrets(docs, length="n_chars")
    assert redacted_df.dtypes == docs.dtypes
    actual = Counter((row.text, row.n_chars) for row in redacted_df.collect())
    assert actual == Counter(
        [(expected, len(expected))] * 2 + [(text, -1) for text in EDGE_CASE_TEXTS]
    )


@pytest.mark.overlap
def test_redaction_masks_full_values_and_ignores_non_secrets(spark):
    pem_header, pem_footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    cases = {
        'password = "Tr0ub4dor&3! \\"made-up" next': "[REDACTED] next",
        "password=p@ssw0rd!made next": "[REDACTED] next",
        "{'api_key': 'made up!', 'n': 1}": "{'[REDACTED], 'n': 1}",
        "user=ann pwd=m@de!up": "[REDACTED] [REDACTED]",
        f"a\n{pem_header}\nProc-Type: 4\n\nbWFkZSB1cA==\n{pem_footer}\nb": "a\n[REDACTED]\nb",
        f"{pem_header}\n{RANDOM_KEY}\n{RANDOM_KEY} cut off": "[REDACTED] cut off",
        f"\ufeff{ACCESS_ID}\ufeff{DIGITS}": "\ufeff[REDACTED]\ufeff[REDACTED]",
    }
    cases |= {
        text: text
        for text in (
            f"commit {DIGITS}",
            "1" * 30,
            "token = tokenizer.encode(x)",
            'token: "short"',
        )
    }
    redacted_rows = (
        redact_secrets(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted_rows] == list(cases.values())


def test_redaction_runs_in_linear_time(spark):
    num_spans = 200_000
    spans_expr = f"transform(sequence(0L, {num_spans - 1}), at -> named_struct('start', 30 * at + 2, 'end', 30 * at + 30))"
    df = spark.range(1).selectExpr(
        f"repeat('é ' || repeat('x', 28), int(id) + {num_spans}) AS text",
        f"{spans_expr} AS spans",
    )
    start_time = time.monotonic()
    assert df.select(redact("text", "spans", "#")).first()[0] == "é #" * num_spans
    assert time.monotonic() - start_time < 60


@pytest.mark.overlap
def test_finds_all_license_name_occurrences(spark, small_dir, tmp_path):
    fragments = [
        "GNU general-Public ",
        "LICENSE",
        "license ",
        "lİcense ",
        "mit ",
        "Apache_",
        "cc ",
        "BY ",
        *"é\n x",
    ]
    rows = make_edge_case_rows(
        small_dir,
        ["MIT License", "cc cc by by " * 2000, *generate_random_texts(fragments)],
    )
    report = queries.license_report(
        spark, create_data_dir(tmp_path, documents=documents(spark, rows))
    ).collect()
    assert Counter(row[:6] for row in report) == Counter(
        reference_license_report(doc_id, text or "") for doc_id, text in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(row.score == (1 if row.labels else 0) for row in report)


@pytest.mark.overlap
def test_notice_matching_tolerates_rewording_but_requires_key_phrases(spark):
    bsd = next(notice.text for notice in NOTICES if notice.label == "bsd")
    reworded = bsd.replace("with or without", "be it with or else without").replace(
        "following", "next"
    )
    negative_cases = [
        bsd.replace("permitted", "forbidden"),
        "source and binary forms, " + "and so on " * 30 + bsd[-65:],
    ]
    texts = [
        *(f"Some words first. {notice.text}" for notice in NOTICES),
        reworded,
        *negative_cases,
    ]
    actual = [
        row.matches
        for row in sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    ]
    for notice, matches in zip(NOTICES, actual):
        assert (notice.label, 1) in {(match.label, match.score) for match in matches}
    assert {match.label for match in actual[0]} == {"gpl", "gpl-2.0"}
    (match,) = actual[len(NOTICES)]
    assert (match.label, match.start) == ("bsd", 4) and 0.6 <= match.score < 1
    assert actual[-2:] == [[], []]


@pytest.mark.overlap
@pytest.mark.parametrize("scan", [scan_secrets, redact_secrets, scan_licenses])
def test_empty_tables(spark, scan):
    assert scan(documents(spark, [])).collect() == []
