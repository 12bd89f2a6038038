"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.builders import rows
from tests.llm.texts import make_documents_df, generate_text, table
from trendlens.llm.boosting import fit_boosted_trees, calibrate, sigmoid
from trendlens.llm.pii import PiiDetector
from trendlens.llm.pii_examples import generate_synthetic_examples


def passes_luhn(digits):
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def expected_base_spans(text):
    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: 14 <= len(digits) <= 19),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda _, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = []
    for kind, (pattern, is_valid) in formats.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if is_valid(match[0], digits) and (kind != "card" or passes_luhn(digits)):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"@@...--++  \n()_é🏳",
        "a",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "256",
        "007",
        "12",
        "555-0100",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111 1111 1111",
        "+1 (202) ",
        "0" * 30,
        "0000000",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(2500)),
    ]
    actual = rows(
        detector.detect(make_documents_df(spark, enumerate(texts))), "doc_id", "spans"
    )
    assert sum(len(spans) for _, spans in actual) > 1000
    for text, (_, spans) in zip(texts, actual, strict=True):
        base_spans = [(s["kind"], s["start"], s["end"]) for s in spans if s["is_base"]]
        assert base_spans == expected_base_spans(text)


def test_redaction_uses_format_and_context(spark, detector):
    cases = {
        "Please call 2025550143 after six": "Please call <PHONE> after six",
        "Reach us on (202) 555-0143.": "Reach us on <PHONE>.",
        "+1 (202) 555-0143 4111111111111111 ok": "<PHONE> <CARD> ok",
        "🏳 jo [at] example [dot] org\nor jo@example.org": "🏳 <EMAIL>\nor <EMAIL>",
        "Mail me at jo.doe@example.org": "Mail me at <EMAIL>",
        "My SSN is 900-12-3456": "My SSN is <SSN>",
        "Pay to GB82 WEST 1234 5698 7654 32 today": "Pay to <IBAN> today",
        "from 2001:db8::8a2e:7334 again": "from <IP> again",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "<SECRET>"',
        "with password=notreal99 set": "with password=<SECRET> set",
        "She was born on 1984-03-12.": "She was born on <BIRTHDATE>.",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "Released on 2019-03-12 at 12:30:45",
        "See commit 0123456789abcdef0123456789abcdef01234567",
        "Licensed under the Apache License, Version 2.0.",
        "Note: something else entirely, at https://example.org/news/2020",
        generate_text(random.Random(2), 200),
        "",
        None,
    ]
    cases |= {text: text for text in non_pii_texts}
    docs_df = make_documents_df(spark, enumerate(cases))
    redacted_df = detector.redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert rows(redacted_df, "doc_id", "text") == list(enumerate(cases.values()))


def test_detector_is_accurate_on_held_out_examples(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 10_000).subtract(
        generate_synthetic_examples(spark)
    )
    predictions = (
        detector.detect(held_out_df, "found").select("spans", "found").collect()
    )
    outcomes = [
        (bool(expected), bool(predicted))
        for expected, predicted in predictions
        if not any(s.is_base for s in predicted)
    ]
    assert len(outcomes) > 1000
    assert np.mean([expected == predicted for expected, predicted in outcomes]) > 0.96


def test_redaction_handles_long_runs_and_many_spans(spark, detector):
    long_runs = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + "@",
        "+1" + " " * 200_000,
    ]
    email_texts = ["é a@b.cd " * 8000, "a@b.cd\n" * 8000, "a@" + "b." * 100_000 + "c"]
    actual = rows(
        detector.redact(make_documents_df(spark, enumerate(long_runs + email_texts))),
        "doc_id",
        "text",
    )
    expected = [*long_runs, "é <EMAIL> " * 8000, "<EMAIL>\n" * 8000, "<EMAIL>"]
    assert [
        text == expected_text for (_, text), expected_text in zip(actual, expected)
    ] == [True] * 7


def test_preserves_duplicate_rows_and_handles_empty_input(spark, detector):
    docs_df = make_documents_df(spark, [(None, "a@b.cd")] * 2)
    assert rows(detector.redact(docs_df), "text", "spans") == [("<EMAIL>", "extra")] * 2
    assert rows(detector.detect(make_documents_df(spark, []))) == []


def test_redaction_plan_has_no_shuffle_or_python_udfs(
    spark, sample_dir, detector, capsys
):
    detector.redact(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Exchange|Python|Arrow|Pandas", capsys.readouterr().out)


def test_boosted_trees_are_calibrated_and_sql_scores_match_numpy(spark):
    rng = np.random.default_rng(3)
    features = rng.integers(4, size=(8000, 3))
    true_probs = np.where((features[:, 0] > 1) & (features[:, 1] > 0), 0.9, 0.2)
    labels = rng.random(8000) < true_probs
    trees = fit_boosted_trees(features[:4000], labels[:4000], trees=2, depth=2)
    margins = sum(tree.predict(features) for tree in trees)
    slope, intercept = calibrate(margins[4000:], labels[4000:])
    assert sigmoid(slope * margins + intercept) == pytest.approx(true_probs, abs=0.04)

    sample_df = table(spark, "n int, f array<int>", enumerate(features[:50].tolist()))
    sql_margins = rows(
        sample_df.select("n", expr(" + ".join(t.sql("f") for t in trees)).alias("sum"))
    )
    assert [margin for _, margin in sql_margins] == pytest.approx(margins[:50])
