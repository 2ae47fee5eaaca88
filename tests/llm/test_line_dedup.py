"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import string
from itertools import product

import pytest

from staylake.llm import bloom, corpus, edit_distance, edit_join
from staylake.llm.edit_distance import (
    banded_distance,
    within_edits_by_chunks,
    bigram_sketch,
    within_edits,
)
from staylake.llm.line_dedup import remove_repeated_lines
from staylake.scratch import materialize
from tests.llm.corpora import (
    collect_ordered_by_id,
    edits,
    mutate_text,
    make_corpus_df,
    random_paragraph,
    space_words,
    table,
)
from tests.measuring import costs


def reference_dedup(texts, max_edits):
    def is_near_duplicate(left, right):
        threshold = min(max_edits, len(left) // 16, len(right) // 16)
        is_candidate = (
            abs(len(left) - len(right)) <= threshold
            and len(set(left) ^ set(right)) <= 2 * threshold
        )
        return is_candidate and edits(left, right) <= threshold

    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n") if text else [], []
        for line_no, line in enumerate(lines):
            if space_words(line):
                removed += [line_no] * any(
                    is_near_duplicate(line, seen_line) for seen_line in seen
                )
                seen.add(line)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append((text and deduped_text, len(lines), removed))
    return results


def generate_near_duplicate_texts(seed):
    rng = random.Random(seed)
    lines = ["", " ", "\t"]
    for length in [3, 15, 16, 17, 31, 32, 33, 47, 48, 49, 64, 70]:
        alphabet = rng.sample("abcdefghijklmnopqrsé🌿", 4)
        base_text = "".join(rng.choices(alphabet, k=length))
        lines += [
            mutate_text(rng, base_text, rng.randrange(4), alphabet) for _ in range(25)
        ]
    for template in (
        "Page {} of the long list",
        "Seen by a visitor from far away on day {}",
    ):
        lines += [
            template.format(rng.randrange(10 ** rng.randint(4, 6))) for _ in range(40)
        ]
    rng.shuffle(lines)
    return [
        None,
        "",
        "\n",
        *("\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)),
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_distance_is_exact_within_band(spark, max_edits):
    rng = random.Random(max_edits)
    base_texts = [
        "".join(rng.choices("abé🌿", k=rng.randrange(80))) for _ in range(700)
    ]
    pairs = [(text, mutate_text(rng, text, rng.randrange(8))) for text in base_texts]
    pairs += [("", ""), ("", "a"), ("ab", ""), ("ab", "ba")]
    result_df = table(spark, pairs, "a string, b string").selectExpr(
        f"least({banded_distance('a', 'b', max_edits)}, {max_edits + 1}) AS ours",
        f"bit_count({bigram_sketch('a')} ^ {bigram_sketch('b')}) AS bits",
        "a",
        "b",
    )
    for actual, differing_bits, a, b in result_df.collect():
        expected = edits(a, b)
        assert (
            actual == min(expected, max_edits + 1)
            and differing_bits + abs(len(a) - len(b)) <= 4 * expected
        )


@pytest.mark.parametrize("max_edits, bucket_lines", [(2, 1000), (3, 1000), (2, 3)])
def test_dedup_matches_brute_force(spark, monkeypatch, max_edits, bucket_lines):
    monkeypatch.setattr(edit_join, "BUCKET_LINES", bucket_lines)
    monkeypatch.setattr(edit_join, "_NEIGHBOURS", 2)
    texts = generate_near_duplicate_texts(max_edits + bucket_lines)
    result_df = remove_repeated_lines(make_corpus_df(spark, texts), max_edits=max_edits)
    assert collect_ordered_by_id(
        result_df, "text", "n_lines", "removed_lines"
    ) == reference_dedup(texts, max_edits)


def test_within_edits_is_exact_for_any_threshold(spark):
    rng = random.Random(4)
    base_texts = [
        "".join(rng.choices("abé🌿", k=rng.randrange(120))) for _ in range(200)
    ]
    pairs = [(text, mutate_text(rng, text, rng.randrange(90))) for text in base_texts]
    cases = [
        (a, b, edits(a, b) + margin, margin >= 0)
        for a, b in pairs
        for margin in (-2, -1, 0)
    ]
    cases_df = table(spark, cases, "a string, b string, allowed int, expected boolean")
    mismatches_df = cases_df.where("allowed >= 0").where(
        f"{within_edits('a', 'b', 'allowed')} != expected"
    )
    assert mismatches_df.collect() == []


def test_edit_threshold_scales_with_line_length(spark):
    rng = random.Random(5)
    prefix = random_paragraph(rng, 2)
    suffix = random_paragraph(rng, 2)
    cases = {f"{prefix} garden {suffix}": [], f"{prefix} kitchen {suffix}": [0]}
    for length in (48, 127, 160, 255, 319, 1000, 5000):
        for edit_type in ("replace", "insert", "delete"):
            for extra_edits in (0, 1):
                chars, n_edits = (
                    rng.choices("abcdefghé🌿", k=length),
                    length // 16 + extra_edits,
                )
                base_text = "".join(chars)
                for pos in (n * length // n_edits + 5 for n in range(n_edits)):
                    chars[pos] = "#" if edit_type == "replace" else f"#{chars[pos]}"
                first, second = [base_text, "".join(chars)][
                    :: -1 if edit_type == "delete" else 1
                ]
                cases |= {first: [], second: [] if extra_edits else [0]}
    result_df = remove_repeated_lines(make_corpus_df(spark, cases))
    assert collect_ordered_by_id(result_df, "removed_lines") == list(cases.values())


@pytest.mark.parametrize("bucket_lines", [1000, 3])
def test_dedup_without_max_edits_matches_brute_force(spark, monkeypatch, bucket_lines):
    monkeypatch.setattr(edit_join, "BUCKET_LINES", bucket_lines)
    monkeypatch.setattr(edit_join, "_NEIGHBOURS", 2)
    monkeypatch.setattr(edit_join, "_PASSES", 2)
    monkeypatch.setattr(edit_join, "_SMALLEST_PASS_CHARS", 1)
    rng = random.Random(bucket_lines)
    base_texts = [
        "".join(rng.choices("abé🌿", k=length)) for length in (19, 46, 62, 124, 155)
    ] * 10
    texts = [
        mutate_text(rng, text, rng.randrange(len(text) // 9)) for text in base_texts
    ]
    result_df = remove_repeated_lines(make_corpus_df(spark, texts))
    assert collect_ordered_by_id(
        result_df, "text", "n_lines", "removed_lines"
    ) == reference_dedup(texts, math.inf)


@pytest.mark.parametrize("max_edits", [2, None])
def test_handles_skew_and_long_lines_without_python_udfs(
    spark, as_if_large, monkeypatch, capsys, max_edits
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    long_line = random_paragraph(random.Random(1), 2000)
    boilerplate = "All rights reserved."
    texts = [
        long_line,
        f"x{long_line}y",
        f"xx{long_line}yyy",
        *[f"{boilerplate}\n{boilerplate}"] * 300,
    ]
    result_df = remove_repeated_lines(make_corpus_df(spark, texts), max_edits=max_edits)
    expected_third = texts[2] if max_edits else ""
    assert collect_ordered_by_id(result_df, "text") == [
        long_line,
        "",
        expected_third,
        boilerplate,
        *[""] * 299,
    ]
    result_df.explain()
    plans = capsys.readouterr().out
    assert "_salt" in plans
    assert not any(
        node in plans for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_unmatched_windows_are_not_shuffled(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=500)) for _ in range(400)]
    with costs(spark) as metrics:
        result_df = remove_repeated_lines(make_corpus_df(spark, [*texts, texts[0][9:]]))
        assert collect_ordered_by_id(result_df, "text") == [*texts, ""]
    assert 0 < metrics.shuffled_rows < sum(map(len, texts)) / 8


@pytest.mark.parametrize("most_words", [bloom.MOST_WORDS, 1])
def test_detects_evenly_spaced_edits_with_any_bloom_filter_size(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(bloom, "MOST_WORDS", most_words)
    monkeypatch.setattr(edit_join, "_PASSES", 2)
    monkeypatch.setattr(edit_join, "_SMALLEST_PASS_CHARS", 1)
    rng, texts = random.Random(most_words), []
    for length in list(range(16, 260)) * 12:
        chars, n_edits = (
            rng.choices(f"{string.ascii_lowercase}é🌿", k=length),
            length // 16,
        )
        base_text = "".join(chars)
        bounds = [n * length // (n_edits + 1) for n in range(n_edits + 2)]
        length_delta = 0
        for segment in rng.sample(range(n_edits + 1), n_edits):
            pos = rng.randrange(bounds[segment], bounds[segment + 1])
            replacements = [
                "#",
                f"#{chars[pos]}",
                f"{chars[pos]}#",
                *[""] * 2 * (length_delta > 0),
            ]
            chars[pos] = rng.choice(replacements)
            length_delta += len(chars[pos]) - 1
        texts += rng.sample([base_text, "".join(chars)], 2)
    result_df = remove_repeated_lines(make_corpus_df(spark, texts))
    assert collect_ordered_by_id(result_df, "removed_lines") == [[], [0]] * (
        len(texts) // 2
    )


def test_large_bloom_filters_are_not_collected_to_driver(spark, as_if_large):
    rng = random.Random(8)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=2000)) for _ in range(2000)]
    with costs(spark) as metrics:
        result_df = remove_repeated_lines(make_corpus_df(spark, [*texts, texts[0][9:]]))
        assert collect_ordered_by_id(result_df, "removed_lines") == [
            *[[]] * len(texts),
            [0],
        ]
    assert (
        max(stage.resultSize() for stage in metrics.stages) < sum(map(len, texts)) / 16
    )


@pytest.mark.parametrize("zones", [3, 8])
def test_matches_segments_shifted_across_zones(spark, monkeypatch, zones):
    monkeypatch.setattr(edit_join, "_MOST_ZONES", zones)
    monkeypatch.setattr(edit_join, "_ZONE_CHARS", 1)
    rng, texts = random.Random(zones), []
    for length in range(16, 400, 5):
        n_edits = length // 16
        for intact_segment, edit_before, edit_after in product(
            range(n_edits + 1), *[("", "#", "#{}")] * 2
        ):
            chars = rng.choices(f"{string.ascii_lowercase}é🌿", k=length)
            base_text = "".join(chars)
            for segment in set(range(n_edits + 1)) - {intact_segment}:
                pos = segment * length // (n_edits + 1) + 2
                chars[pos] = (
                    edit_before if segment < intact_segment else edit_after
                ).format(chars[pos])
            if len(mutated_text := "".join(chars)) >= length:
                texts += rng.sample([base_text, mutated_text], 2)
    result_df = remove_repeated_lines(make_corpus_df(spark, texts))
    assert collect_ordered_by_id(result_df, "removed_lines") == [[], [0]] * (
        len(texts) // 2
    )


def test_chunked_check_accepts_only_pairs_within_threshold(spark):
    rng = random.Random(7)
    base_texts = [random_paragraph(rng, 12)[: rng.randrange(600)] for _ in range(100)]
    pairs = [(text, mutate_text(rng, text, rng.randrange(6))) for text in base_texts]
    pairs += [
        (base_texts[0], base_texts[0] + "x" * 300),
        (base_texts[0] + "x" * 300, base_texts[0]),
        ("", ""),
    ]
    pairs_df = table(spark, pairs, "a string, b string").selectExpr(
        "*", "levenshtein(a, b) AS exact"
    )
    predicates = (
        within_edits_by_chunks("a", "b", threshold)
        for threshold in ("exact - 1", "4 * exact")
    )
    assert set(map(tuple, pairs_df.selectExpr(*predicates).collect())) == {
        (False, True)
    }


def test_large_near_duplicate_cluster_is_not_paired_on_rare_segments(
    spark, monkeypatch
):
    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    pair_counts = []
    original_verify = edit_join._verified
    monkeypatch.setattr(edit_join, "_verified", count_and_verify)
    monkeypatch.setattr(edit_join, "BUCKET_LINES", 350)
    base_text = "".join(random.Random(9).choices(string.ascii_lowercase, k=240))
    texts = [
        f"{base_text[:pos]}{marker}{base_text[pos:]}"
        for pos in range(40, 240)
        for marker in ("#", "##")
    ]
    # These two have different prefixes, so they join the cluster only on its less common segments.
    texts = [
        f"{'A' * 9}{base_text[9:]}",
        *texts,
        f"{base_text[:9]}{'B' * 9}{base_text[18:]}",
    ]
    result_df = remove_repeated_lines(make_corpus_df(spark, texts))
    assert collect_ordered_by_id(result_df, "removed_lines") == [
        [],
        *[[0]] * (len(texts) - 1),
    ]
    assert sum(pair_counts) < 25 * len(texts)


def max_stage_rows_written(metrics):
    return max(
        stage.shuffleWriteRecords() + stage.outputRecords() for stage in metrics.stages
    )


def test_near_duplicates_below_bucket_limit_avoid_pair_explosion(spark):
    base_text = "".join(random.Random(10).choices(string.ascii_lowercase, k=70))
    texts = [f"{base_text[:40]}{i:03}{base_text[40:]}" for i in range(900)]
    with costs(spark) as metrics:
        result_df = remove_repeated_lines(make_corpus_df(spark, texts))
        assert collect_ordered_by_id(result_df, "removed_lines") == [
            [],
            *[[0]] * (len(texts) - 1),
        ]
    assert max_stage_rows_written(metrics) < 50 * len(texts)


@pytest.mark.parametrize("bucket_lines", [1000, 12])
def test_finds_all_matches_within_and_across_clusters(spark, monkeypatch, bucket_lines):
    monkeypatch.setattr(edit_join, "BUCKET_LINES", bucket_lines)
    monkeypatch.setattr(edit_join, "_NEIGHBOURS", 2)
    monkeypatch.setattr(edit_join, "_TILE_PAIRS", 50)
    rng, texts = random.Random(bucket_lines), []
    for length in (30, 63, 79, 126, 158):
        variants = [random_paragraph(rng, 20)[:length]]
        for _ in range(150):
            parent = rng.choice(variants[:30])
            variants.append(mutate_text(rng, parent, rng.randint(1, length // 9)))
        texts += [
            *variants,
            *(random_paragraph(rng)[: length // 8] + variants[0] for _ in range(50)),
        ]
    rng.shuffle(texts)
    docs_df = make_corpus_df(spark, texts)
    threshold = "int(least(length(text), length(other)) div 16)"
    pairs_df = docs_df.crossJoin(docs_df.toDF("earlier", "other"))
    pairs_df = pairs_df.where(
        f"earlier < doc_id AND abs(length(text) - length(other)) <= {threshold}"
    )
    matches_df = pairs_df.where(f"levenshtein(text, other, {threshold}) >= 0")
    duplicate_ids = set(collect_ordered_by_id(matches_df, "doc_id"))
    expected = [[0] * (doc_id in duplicate_ids) for doc_id in range(len(texts))]
    assert (
        collect_ordered_by_id(remove_repeated_lines(docs_df), "removed_lines")
        == expected
    )


def test_large_cluster_without_matches_avoids_pair_explosion(spark):
    rng = random.Random(11)
    template = "".join(rng.choices(string.ascii_lowercase, k=74))
    texts = [chr(0x4E00 + i) * 5 + template for i in range(1200)]
    with costs(spark) as metrics:
        result_df = remove_repeated_lines(
            make_corpus_df(spark, [*texts, texts[600][:-3]])
        )
        assert collect_ordered_by_id(result_df, "text") == [*texts, ""]
    assert max_stage_rows_written(metrics) < 100 * len(texts)


def test_affix_filter_rejects_only_pairs_above_threshold(spark):
    rng = random.Random(12)
    base_texts = [
        "".join(rng.choices("abé🌿", k=rng.randrange(60))) for _ in range(500)
    ]
    pairs = [(text, mutate_text(rng, text, rng.randrange(12))) for text in base_texts]
    cases = [(a, b, edits(a, b), False) for a, b in pairs]
    passage = random_paragraph(rng)
    cases += [("x" * 9 + passage, "y" * 10 + passage, 8, True)]
    cases += [(passage + "x" * 10, passage + "y" * 9, 8, True)]
    cases_df = table(spark, cases, "a string, b string, allowed int, expected boolean")
    predicate = edit_distance.exceeds_edits_by_affix(
        "a", "b", "length(a) - length(b)", "allowed"
    )
    assert cases_df.where(f"{predicate} != expected").collect() == []


@pytest.mark.parametrize("alphabet", ["abcdefghijklmnop", "абвгдежзийклмно🌿"])
def test_lines_that_share_only_a_frequent_phrase_are_not_paired(
    spark, monkeypatch, alphabet
):
    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    def random_repeated_pattern():
        return "".join(rng.sample(alphabet, 5)) * 12

    pair_counts = []
    original_verify = edit_join._verified
    rng = random.Random(13)
    monkeypatch.setattr(edit_join, "_verified", count_and_verify)
    # Synthetic low-quality lines.
    texts = [
        f"{random_repeated_pattern()}{' and so on' * 5}{random_repeated_pattern()}"
        for _ in range(300)
    ]
    result_df = remove_repeated_lines(make_corpus_df(spark, [*texts, texts[7][10:]]))
    assert collect_ordered_by_id(result_df, "text") == [*texts, ""]
    assert sum(pair_counts) < len(texts)


def test_histogram_filter_rejects_only_pairs_above_threshold(spark):
    rng = random.Random(14)
    base_texts = [
        "".join(rng.choices("ab'é🌿", k=rng.randrange(400))) for _ in range(100)
    ]
    pairs = [(text, mutate_text(rng, text, rng.randrange(12))) for text in base_texts]
    cases = [(a, b, edits(a, b), False) for a, b in pairs]
    for length, (suffix, threshold) in product(
        range(130), [("ééé", 2), ("ééé", 3), ("", 2), ("", 3)]
    ):
        cases += [
            ("🌿" * (length + 3), "🌿" * length + suffix, threshold, threshold < 3)
        ]
    encoded_chars = [char.encode() for char in "ab'é🌿"]
    histogram_exprs = (
        f"{edit_distance.char_histogram(column, encoded_chars)} AS of_{column}"
        for column in "ab"
    )
    cases_df = table(spark, cases, "a string, b string, allowed int, expected boolean")
    cases_df = cases_df.selectExpr(
        "*", "length(a) - length(b) AS longer_by", *histogram_exprs
    )
    histogram_fields = cases_df.schema["of_a"].dataType.names
    predicate = edit_distance.exceeds_edits_by_histogram(
        "of_a", "of_b", histogram_fields, "longer_by", "allowed"
    )
    assert cases_df.where(f"{predicate} != expected").collect() == []


def test_cluster_search_runs_in_multiple_tasks(spark, as_if_large, monkeypatch):
    def match_and_count_tasks(*args):
        with costs(spark) as metrics:
            result = original_match(*args)
        task_counts.append(metrics.stages[0].numTasks())
        return result

    task_counts = []
    original_match = edit_join._matched
    monkeypatch.setattr(edit_join, "_matched", match_and_count_tasks)
    template = "".join(random.Random(15).choices(string.ascii_lowercase, k=74))
    texts = [chr(0x4E00 + i) * 5 + template for i in range(300)]
    assert (
        collect_ordered_by_id(
            remove_repeated_lines(make_corpus_df(spark, texts)), "text"
        )
        == texts
    )
    assert min(task_counts) > 1


def test_each_extra_pass_adds_two_materializations(spark, monkeypatch):
    def materialize_spy(df):
        materialize_calls.append(df.columns)
        return materialize(df)

    def count_materializations(n_passes):
        materialize_calls.clear()
        monkeypatch.setattr(edit_join, "_PASSES", n_passes)
        monkeypatch.setattr(edit_join, "_FEW_PASSES", n_passes)
        result_df = remove_repeated_lines(
            make_corpus_df(spark, [*texts, *near_duplicates])
        )
        assert collect_ordered_by_id(result_df, "text") == [
            *texts,
            *[""] * len(near_duplicates),
        ]
        return len(materialize_calls)

    monkeypatch.setattr(edit_join, "_SMALLEST_PASS_CHARS", 1)
    monkeypatch.setattr(corpus, "materialize", materialize_spy)
    materialize_calls, rng = [], random.Random(16)
    texts = [
        "".join(rng.choices(string.ascii_lowercase, k=k)) for k in (200, 210, 220) * 100
    ]
    near_duplicates = [text[10:] for text in texts[1:3]]
    assert count_materializations(3) - count_materializations(1) == 2 * 2


def test_shared_passages_at_distant_offsets_are_not_joined(spark, monkeypatch):
    def pool_keys_spy(postings_df):
        posting_counts.append(postings_df.count())
        return original_pool_keys(postings_df)

    def random_text():
        return "".join(rng.choices(string.ascii_lowercase, k=200))

    posting_counts = []
    original_pool_keys = edit_join.pool_keys
    rng = random.Random(17)
    monkeypatch.setattr(edit_join, "pool_keys", pool_keys_spy)
    passages = [random_text() for _ in range(200)]
    texts = [
        text
        for passage in passages
        for text in (passage + random_text(), random_text() + passage)
    ]
    result_df = remove_repeated_lines(make_corpus_df(spark, [*texts, texts[0][20:]]))
    assert collect_ordered_by_id(result_df, "text") == [*texts, ""]
    assert 0 < sum(posting_counts) < 2 * len(texts)
