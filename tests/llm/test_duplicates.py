"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

import itertools
import random
import re

import pytest

from flightmart.llm import similarity_join
from flightmart.llm.components import connected_components
from flightmart.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from flightmart.llm.lsh_forest import LABEL_DIGITS, LSHForestConfig
from flightmart.llm.similarity_join import drop_near_duplicates, find_near_duplicates
from flightmart.llm.workspace import Workspace
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    odd_texts,
    generate_text,
    add_dirty_data,
)


def compute_exact_duplicate_groups(texts: dict) -> dict:
    normalised = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [other_id for other_id in normalised if normalised[other_id] == text]
        for doc_id, text in normalised.items()
    }
    return {
        doc_id: (min(group), len(group), doc_id == min(group))
        for doc_id, group in groups.items()
    }


def compute_near_duplicate_clusters(texts: dict, threshold: float = 0.8) -> dict:
    doc_words = {
        doc_id: (text or "").encode().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in doc_words.items()
    }
    cluster_ids, link_counts = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for a, b in itertools.combinations(texts, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if (
            intersection_size
            / (len(shingles[a]) + len(shingles[b]) - intersection_size)
            >= threshold
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return {doc_id: (cluster_ids[doc_id], link_counts[doc_id]) for doc_id in texts}


def test_exact_duplicates_match_reference_on_edge_cases_and_shared_prefixes(spark):
    prefix = generate_text(0, 200)
    texts = odd_texts() | {
        100: f"{prefix} x",
        101: f"{prefix} y",
        102: f"{prefix}\r\nx",
        103: f"x {prefix}",
    }
    groups_df = find_exact_duplicates(add_dirty_data(documents(spark, texts)))
    assert collect_by_doc_id(
        groups_df, "keep_id", "group_size", "kept"
    ) == compute_exact_duplicate_groups(texts)


@pytest.mark.parametrize("drop", [drop_exact_duplicates, drop_near_duplicates])
def test_deduplication_keeps_one_complete_row_per_group(spark, drop):
    docs_df = add_dirty_data(
        documents(
            spark,
            {
                6: generate_text(0, 30),
                4: generate_text(0, 30),
                5: generate_text(1, 30),
                8: None,
                9: "",
            },
        )
    )
    deduplicated_df = drop(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_by_doc_id(deduplicated_df, "text", "kept") == {
        4: (generate_text(0, 30), "clash"),
        5: (generate_text(1, 30), "clash"),
        8: (None, "clash"),
    }


def test_near_duplicates_match_reference_on_edge_cases(spark):
    clusters_df = find_near_duplicates(add_dirty_data(documents(spark, odd_texts())))
    assert collect_by_doc_id(
        clusters_df, "class_id", "n_links"
    ) == compute_near_duplicate_clusters(odd_texts())


@pytest.mark.parametrize(("threshold", "block_documents"), [(0.8, 7), (0.6, 1000)])
def test_finds_all_links_in_large_cluster_and_long_chain(
    spark, threshold, block_documents
):
    near_duplicates = [
        replace_random_words(generate_text("family", 150), seed % 4, seed)
        for seed in range(90)
    ]
    chain_words = generate_text("story", 400).split()
    chain = [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    boilerplate = [
        f"{generate_text('notice', 50)} {generate_text(seed, 20)}" for seed in range(30)
    ]
    texts = dict(
        enumerate(random.Random(0).sample(near_duplicates + chain + boilerplate, 150))
    )
    clusters_df = find_near_duplicates(
        documents(spark, texts), LSHForestConfig(threshold=threshold), block_documents
    )
    assert collect_by_doc_id(
        clusters_df, "class_id", "n_links"
    ) == compute_near_duplicate_clusters(texts, threshold)


def test_counts_clique_links_without_pairwise_comparison(spark, monkeypatch):
    original = generate_text("original", 200)
    clique_size = 2000
    tile_row_counts = []
    # Documents -2 and -3 differ too much from the original to join its clique, but still match every other document.
    texts = {
        seed: replace_random_words(original, 1, seed) for seed in range(clique_size)
    }
    texts |= {
        -1: texts[0],
        -2: f"{original} {generate_text(0, 23)}",
        -3: f"{original} {generate_text(0, 24)}",
    }
    select_members = similarity_join._members_with_new_pairs

    def select_members_spy(tiles_df, depths):
        tile_row_counts.append(tiles_df.count())
        return select_members(tiles_df, depths)

    monkeypatch.setattr(similarity_join, "_members_with_new_pairs", select_members_spy)
    clusters_df = find_near_duplicates(documents(spark, texts), block_documents=40)
    assert collect_by_doc_id(clusters_df, "class_id", "n_links") == dict.fromkeys(
        texts, (-3, len(texts) - 1)
    )
    assert tile_row_counts[0] < 2 * LSHForestConfig().trees * clique_size


def test_links_pair_at_similarity_threshold_but_not_below(spark):
    texts = {
        1: generate_text(0, 104),
        2: generate_text(0, 84),
        3: generate_text(1, 104),
        4: generate_text(1, 83),
    }
    actual = collect_by_doc_id(
        find_near_duplicates(documents(spark, texts)), "class_id", "n_links"
    )
    assert actual == {1: (1, 1), 2: (1, 1), 3: (3, 0), 4: (4, 0)}


def test_prefix_shortening_stops_at_target_recall_and_shortens_skewed_trees_last():
    default_config = LSHForestConfig()
    lower_recall_config = LSHForestConfig(recall=0.999)
    skewed_costs = {(0, depth): 10.0**9 / depth for depth in range(1, LABEL_DIGITS)}
    depths = default_config.shorten(skewed_costs)
    assert (
        default_config.reaches_recall(depths)
        and depths[0] == LABEL_DIGITS > default_config.shorten({})[0]
    )
    assert sum(lower_recall_config.shorten(skewed_costs)) > sum(depths)
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForestConfig(threshold=0.1, trees=4)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(path)] + [
        (99, leaf) for leaf in range(50, 60)
    ]
    with Workspace(spark) as workspace:
        components = connected_components(
            spark.createDataFrame(edges, "node long, parent long"), workspace
        ).collect()
    assert sorted(components) == [(node, 0) for node in range(1, 40)] + [
        (node, 50) for node in (*range(51, 60), 99)
    ]
