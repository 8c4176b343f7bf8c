"""Tests that check the similarity join against brute force and connected components against union-find."""

import random
from itertools import combinations

import pytest

from millrace.llm.chosen_path import ChosenPath
from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.reports import near_duplicate_classes
from millrace.scratch import ScratchSpace
from millrace.sources.datasets import load
from tests.llm.corpora import corpus, replace_random_words, generate_text
from tests.support import assert_close, to_sorted_rows, create_df, rows


def brute_force_similar_pairs(records, threshold=0.8):
    def build_shingles(text):
        words = (text or "").casefold().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        sorted((doc_id, build_shingles(text)) for doc_id, text in records), 2
    ):
        if (
            min(len(left_shingles), len(right_shingles))
            / max(len(left_shingles), len(right_shingles))
            >= threshold
        ):
            overlap = len(left_shingles & right_shingles)
            if (
                jaccard := overlap
                / (len(left_shingles) + len(right_shingles) - overlap)
            ) >= threshold:
                yield left_id, right_id, jaccard


def find_component_roots(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst, *_ in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def expected_classes(records):
    edges = list(brute_force_similar_pairs(records))
    roots = find_component_roots([doc_id for doc_id, _ in records], edges)
    return to_sorted_rows(
        (node, root, sum(node in edge[:2] for edge in edges))
        for node, root in roots.items()
    )


def test_report_matches_brute_force(spark, data_dir):
    records = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert rows(near_duplicate_classes(spark, data_dir)) == expected_classes(records)


@pytest.mark.parametrize("task_size", [20, 10_000], ids=["by_shuffles", "inside_tasks"])
def test_splitting_large_groups_preserves_all_edges(spark, large_scale, task_size):
    template = generate_text(1, 150)
    passage = generate_text(2, 40)
    long_text = generate_text(3, 90_000)
    texts = [replace_random_words(template, n, n % 4) for n in range(90)]
    texts += [f"{passage} {generate_text(100 + n, 50)}" for n in range(40)]
    texts += [f"{generate_text(4, 100)} {n}" for n in range(40)]
    texts += [
        long_text,
        replace_random_words(long_text, 1, 500),
        None,
        "",
        " \n",
        "Two words",
        "two  WORDS",
        "two",
    ]
    records = list(enumerate(texts, -20))
    join = JaccardJoin(
        search=ChosenPath(bucket_size=10, task_size=task_size), block_sets=16
    )
    assert rows(
        join.classes(corpus(spark, records)).drop("copy_of")
    ) == expected_classes(records)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_finds_pairs_exactly_at_threshold(spark, threshold):
    texts = [generate_text(n, 104) for n in range(100)]
    truncated_texts = [
        " ".join(text.split()[: int(100 * threshold) + 4 - n % 2])
        for n, text in enumerate(texts)
    ]
    records = list(enumerate(texts + truncated_texts))
    pairs = rows(
        JaccardJoin(search=ChosenPath(threshold)).pairs(corpus(spark, records))
    )
    assert len(pairs) == 50
    assert_close(pairs, to_sorted_rows(brute_force_similar_pairs(records, threshold)))


def test_deduplication_keeps_one_full_row_per_class(spark):
    text = generate_text(1, 200)
    records = [
        (7, text),
        (7, text),
        (7, "an older version"),
        (9, replace_random_words(text, 1, 1)),
        (None, "no id"),
        (3, None),
    ]
    assert rows(JaccardJoin().deduplicate(corpus(spark, records))) == rows(
        corpus(spark, [(3, None), (7, text)])
    )


def test_empty_corpus(spark):
    assert JaccardJoin().classes(corpus(spark, [])).isEmpty()


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(100, 140)),
        (700, 700),
        (-2, -1),
        (-1, -2),
    ]
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    with ScratchSpace(spark) as scratch:
        actual = rows(
            connected_components(
                create_df(spark, edges, "node long, other long"), scratch
            )
        )
    assert actual == to_sorted_rows(
        (node, root) for node, root in expected.items() if node != root
    )
