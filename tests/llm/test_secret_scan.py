import hashlib
import random
import re
import string

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import executed_plan, collect_rows
from tillhouse.llm.queries import read_table, secret_report
from tillhouse.llm.secret_scan import (
    KINDS,
    generate_labelled_samples,
    scan_secrets,
    train_randomness_model,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def pattern_spans(text: str | None) -> list[tuple[int, str, int]]:
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[1])))


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_labelled_samples(
            documents(spark, [(seed, generate_text(seed)) for seed in range(40)])
        )
    )


def test_pattern_spans_match_python_regex_search(spark, model):
    # These credentials are synthetic test data.
    fragments = ["token", "API_Key", "paſſwd", ":", " = ", "'", "abc"]
    fragments += ["AKIA", "MADEUP00", "0123456789ab", " ", "\U0001f600"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += ["token:token:abcdefgh", "é secret=madeup " * 700]
    result = scan_secrets(
        documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS], "secrets", "token"),
        model,
    )
    rows = result.select("text", "secrets").collect()
    assert len(rows) == len(texts) + len(EDGE_CASE_ROWS)
    for text, spans in rows:
        assert [
            tuple(span) for span in spans if span.kind != "random"
        ] == pattern_spans(text)
    assert not re.search("Python|Exchange", executed_plan(result))


def test_detects_unseen_random_keys_but_not_identifiers(spark, model):
    # These keys are randomly generated for the test and are not real credentials.
    rng = random.Random(1)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    non_secrets = """getElementsByTagName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS internationalization
        src/main/resources/templates XMLHttpRequestUpload parse_iso8601_datetime Donaudampfschifffahrt 4000123412341234
        background-color-hover convertUtf8ToUtf16 quarterly_report_2024-06 ------------------------
        __dataclass_fields__ //////////////////////// +----+-----+------+----+""".split()
    result = scan_secrets(
        documents(spark, enumerate(f"é {token}." for token in keys + non_secrets)),
        model,
    )
    detected = {
        row.text[span.start : span.end]
        for row in result.collect()
        for span in row.secrets
    }
    assert len(detected & set(keys)) >= 0.97 * len(keys)
    assert detected <= set(keys)


def test_handles_no_valid_samples_and_empty_input(spark):
    invalid_df = spark.createDataFrame(
        [(None, True), ("", False)], "token string, is_random boolean"
    )
    neutral_model = train_randomness_model(invalid_df)
    assert not any(neutral_model.log_ratios)
    assert scan_secrets(documents(spark, []), neutral_model).count() == 0


def test_secret_report_counts_and_hashes_pattern_spans(spark, tiny_dir):
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, tiny_dir, "documents"), "doc_id", "text"
    ):
        spans = pattern_spans(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[1] == kind for span in spans) for kind in PATTERNS),
                digest,
            )
        )
    assert (
        collect_rows(
            secret_report(spark, tiny_dir),
            "doc_id",
            "n_assign",
            "n_access",
            "n_hex",
            "base_sha256",
        )
        == expected
    )
