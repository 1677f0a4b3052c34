"""Test ROUGE-L and chrF++ against reference implementations. All texts are synthetic."""

import re
import string
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelmill.functions.overlap import common_subsequence_length
from modelmill.functions.stemming import stem
from modelmill.operators.text_metrics import chrf, generation_metrics, rouge_l
from modelmill.plans import generation, instructions
from tests.support import physical_plan, read_records, rows

# Words from Porter's paper with their final stems.
STEMMING_CASES = """
caresses caress, ponies poni, ties ti, cats cat, feed feed, agreed agre, plastered plaster, bled bled,
motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, tanned tan, falling fall,
hissing hiss, fizzed fizz, failing fail, filing file, happy happi, sky sky, relational relat, conditional condit,
rational ration, digitizer digit, vietnamization vietnam, operator oper, feudalism feudal, hopefulness hope,
triplicate triplic, formative form, electrical electr, goodness good, revival reviv, allowance allow,
replacement replac, adoption adopt, communism commun, probate probat, rate rate, cease ceas, controll control,
roll roll, generalizations gener, oscillators oscil, opinion opinion
"""
REFUSAL_PATTERN = re.compile(
    r"i['’]?m sorry|(i cannot|i can['’]t|as an ai)\b|outside of my area|programming-related"
    "|only answer questions related to computer science|do not have specific advice"
)


def reference_lcs_length(first, second):
    prev_row = [0] * (len(second) + 1)
    for a in first:
        row = [0]
        for j, b in enumerate(second):
            row.append(prev_row[j] + 1 if a == b else max(row[j], prev_row[j + 1]))
        prev_row = row
    return prev_row[-1]


def plain_rouge(pair):
    a, b = (
        [stem(t) if len(t) > 3 else t for t in re.findall("[a-z0-9]+", text.lower())]
        for text in pair
    )
    return 2 * reference_lcs_length(a, b) / (len(a) + len(b)) if a and b else 0


def reference_ngrams(text):
    words = []
    for word in text.split():
        if len(word) > 1 and word[-1] in string.punctuation:
            words += [word[:-1], word[-1]]
        elif len(word) > 1 and word[0] in string.punctuation:
            words += [word[0], word[1:]]
        else:
            words.append(word)
    orders = [("".join(words), n) for n in range(1, 7)] + [
        (tuple(words), n) for n in (1, 2)
    ]
    return [
        Counter(symbols[i : i + n] for i in range(len(symbols) - n + 1))
        for symbols, n in orders
    ]


def reference_chrf(pairs):
    pred_counts = Counter()
    ref_counts = Counter()
    match_counts = Counter()
    for prediction, reference in pairs:
        for order, (a, b) in enumerate(
            zip(reference_ngrams(prediction), reference_ngrams(reference))
        ):
            pred_counts[order] += a.total() if b else 0
            ref_counts[order] += b.total()
            match_counts[order] += (a & b).total()
    if not match_counts.total():
        return 0
    p, r = (
        fmean(match_counts[order] / total[order] for order in +pred_counts)
        for total in (pred_counts, ref_counts)
    )
    return 500 * p * r / (4 * p + r)


def reference_metrics(pairs):
    if not pairs:
        return (None,) * 4
    refusal_rate = fmean(
        bool(REFUSAL_PATTERN.search(prediction.lower())) for prediction, _ in pairs
    )
    mean_length = fmean(len(prediction) for prediction, _ in pairs)
    return (
        fmean(map(plain_rouge, pairs)),
        reference_chrf(pairs),
        refusal_rate,
        mean_length,
    )


def test_stem_matches_porter_paper_examples():
    examples = dict(map(str.split, STEMMING_CASES.split(",")))
    assert {word: stem(word) for word in examples} == examples


@given(st.text("abc", max_size=90), st.text("abcd", max_size=90))
def test_bit_vector_lcs_matches_dynamic_programming(first, second):
    assert common_subsequence_length(first, second) == reference_lcs_length(
        first, second
    )


def test_rouge_and_chrf_match_known_values(table):
    schema = "model string, prediction string, reference_text string"
    assert rouge_l(
        table(schema, ("m", "A b c", "a c d e"), ("m", "x", ""))
    ).first() == pytest.approx((2, 2 / 7))
    inflected = table(schema, ("m", "cats running", "cat runs"))
    assert [
        rouge_l(inflected, stem=use_stemming).first().rouge_l
        for use_stemming in (True, False)
    ] == [1, 0]
    boundary_cases = table(
        schema, ("same", "a b, c", "a b, c"), ("unrelated", "abc", "xyz")
    )
    assert rows(chrf(boundary_cases, ["model"])) == [
        pytest.approx(("same", 1, 100)),
        ("unrelated", 1, 0),
    ]


def test_rouge_tokenizes_in_the_jvm(spark, small):
    assert "regexp_extract_all(lower(" in physical_plan(
        generation.rouge_l_by_model(spark, small)
    )


def test_unselected_metrics_are_pruned_from_plan(spark, small):
    assert "count_ngrams" not in physical_plan(
        generation.rouge_l_by_model(spark, small)
    )
    assert "rouge_l" not in physical_plan(generation.chrf_by_model(spark, small))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_per_model_metrics_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = defaultdict(list)
    for call in read_records(data_dir, "generations"):
        pairs[call["model_name"]].append(
            (call["prediction"] or "", call["reference_text"] or "")
        )
    expected = [
        (model, len(pairs[model]), *reference_metrics(pairs[model]))
        for model in sorted(pairs)
    ]
    calls = spark.read.parquet(f"{data_dir}/generations.parquet")
    assert rows(generation_metrics(calls, ["model_name"])) == [
        pytest.approx(row) for row in expected
    ]
    assert rows(generation.rouge_l_by_model(spark, data_dir)) == [
        pytest.approx(row[:3]) for row in expected
    ]


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_served_response_metrics_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = defaultdict(list)
    responses = dict(rows(generation.parse_serve_responses(spark, data_dir)))
    for call in read_records(data_dir, "generations"):
        if (call["prompt"] or "").strip() and (
            reference := (call["reference_text"] or "").strip()
        ):
            pairs[call["model_name"]].append((responses[call["call_id"]], reference))
    expected = []
    for model in sorted(pairs):
        parsed = [pair for pair in pairs[model] if pair[0] is not None]
        expected.append(
            pytest.approx(
                (
                    model,
                    len(parsed),
                    len(pairs[model]) - len(parsed),
                    *reference_metrics(parsed),
                )
            )
        )
    assert rows(generation.evaluate_served_generations(spark, data_dir)) == expected


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_echo_model_metrics_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pairs = []
    for _, prompt, reference in rows(instructions.evaluation_pairs(spark, data_dir)):
        prediction = prompt.strip()[-128:]
        for stop_sequence in ("\n\n###", "\n### Instruction", "\n### Input"):
            head, found, _ = prediction.partition(stop_sequence)
            prediction = head.rstrip() if found else head
        pairs.append((prediction, reference))
    assert generation.generate_and_evaluate(spark, data_dir).first() == pytest.approx(
        (len(pairs), *reference_metrics(pairs))
    )
