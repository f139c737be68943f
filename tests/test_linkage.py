from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlake.functions.text import trigrams
from rentlake.linkage.addresses import find_spelling_variants
from rentlake.linkage.candidates import generate_candidate_pairs
from rentlake.linkage.components import connected_components
from rentlake.linkage.homes import property_clusters
from rentlake.linkage.register import HomeRegistry
from rentlake.operators.sizing import MAX_GROUP_ROWS
from rentlake.queries import linkage
from rentlake.session import session_settings
from rentlake.sources.versioned import VersionedTable
from tests.brute_force import listings as brute_force
from tests.builders import make_dataframe, listing
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, collect_tuples


def generate_random_words(spark, count: int, alphabet: str, lengths: range):
    rng = Random(3)
    words = sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )
    return words, spark.createDataFrame(pa.table({"address": words})).withColumn(
        "place", F.lit("one")
    )


def test_finds_all_spelling_variants_in_dense_block(spark):
    words, addresses = generate_random_words(spark, 400, "abc😀", range(1, 10))
    expected = [
        pair for pair in combinations(words, 2) if brute_force.edit_distance(*pair) <= 2
    ]
    assert (
        collect_tuples(
            find_spelling_variants(addresses, ["place"], 2), "address_a", "address_b"
        )
        == expected
    )


def test_dissimilar_texts_in_same_block_yield_few_candidate_pairs(spark):
    words, addresses = generate_random_words(spark, 5_000, "abcdefghij", range(18, 25))
    texts = addresses.withColumnRenamed("address", "text").withColumn(
        "tokens", trigrams("text")
    )
    pairs = generate_candidate_pairs(texts, ["place"], F.lit(6))
    assert pairs.count() < 0.005 * len(words) ** 2 / 2


def test_tiling_skewed_signature_preserves_all_pairs(spark):
    id_col = F.col("id")
    texts = spark.range(1_100).select(
        (id_col * 0).alias("place"), id_col.alias("text"), F.lit(["a"]).alias("tokens")
    )
    assert (
        generate_candidate_pairs(texts, ["place"], F.lit(0)).count()
        == 1_100 * 1_099 / 2
    )


@pytest.mark.parametrize("max_group_rows", ["100", "10000"])
def test_each_long_chain_forms_one_connected_component(spark, max_group_rows):
    nodes = Random(5).sample(range(10**6), 1_200)
    chains = [nodes[:1_000], nodes[1_000:]]
    edges = [
        {"block": 0, "a": a, "b": b}
        for chain in chains
        for a, b in zip(chain, chain[1:])
    ]
    with session_settings(spark, {MAX_GROUP_ROWS: max_group_rows}):
        labels = dict(
            collect_tuples(
                connected_components(spark.createDataFrame(pa.Table.from_pylist(edges)))
            )
        )
    for chain in chains:
        (label,) = {labels[node] for node in chain}
        assert label in chain


def test_clusters_many_similar_units_without_pairwise_comparison(spark):
    constants = {name: F.lit(value) for name, value in listing(0).items()}
    id_col = F.col("id")
    overrides = {
        "row_id": id_col,
        "garage": id_col,
        "area": 60 + id_col % 7,
        "price": 1000 + id_col / 500,
    }
    clusters = property_clusters(
        spark.range(100_000).withColumns({**constants, **overrides})
    )
    assert collect_tuples(clusters.groupBy("cluster_id", "cluster_size").count()) == [
        (0, 100_000, 100_000)
    ]


def test_clusters_with_chained_typos_match_brute_force(spark, tmp_path):
    rng = Random(11)

    def make_noisy_address(street: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(street))
            street = (
                street[:position]
                + rng.choice(["", "x", "y"])
                + street[position + rng.randrange(2) :]
            )
        return f"{street}, 1"

    rows = [
        listing(
            row_id,
            address=make_noisy_address("rua do sol"),
            area=rng.randint(1, 40),
            price=rng.uniform(500, 5000),
        )
        for row_id in range(400)
    ]
    data_dir = write_tables(tmp_path, {"raw_listings": rows})
    assert_same_rows(
        linkage.property_clusters(spark, data_dir),
        brute_force.property_clusters(data_dir),
    )


def test_registry_matches_full_history_clusters(spark, data_dir):
    clusters = list(brute_force.property_clusters(data_dir))
    sizes = {row["cluster_id"]: row["cluster_size"] for row in clusters}
    cluster_by_row_id = {row["offer_id"]: row["cluster_id"] for row in clusters}
    # The registry identifies an offer by its first ingested row, which may not have the lowest row_id.
    for rows in brute_force.group_rows(
        brute_force.priced_rows(data_dir), brute_force.offer_of
    ).values():
        row_ids = [row["row_id"] for row in rows]
        cluster_by_row_id.update(
            dict.fromkeys(row_ids, cluster_by_row_id.get(min(row_ids)))
        )
    homes = collect_tuples(
        linkage.property_register(spark, data_dir), "home_id", "offers"
    )
    assert sorted(
        (cluster_by_row_id[home_id], offers) for home_id, offers in homes
    ) == sorted(sizes.items())


def test_home_ids_are_stable_across_merge_and_split(spark, tmp_path):
    registry = HomeRegistry(VersionedTable(spark, str(tmp_path)))

    def update_and_get_home_ids(*rows: dict) -> dict[int, int]:
        registry.update(make_dataframe(spark, "raw_listings", rows))
        return dict(collect_tuples(registry.offers(), "offer_id", "home_id"))

    unlinked = (
        listing(10, area=70, garage=None),
        listing(20, area=74, address="RUA A, 10"),
        listing(30, bedrooms=5),
    )
    assert update_and_get_home_ids(*unlinked) == {10: 10, 20: 20, 30: 30}

    assert update_and_get_home_ids(
        listing(5, 2, area=72), listing(1, 2, bedrooms=5)
    ) == {5: 10, 10: 10, 20: 10, 30: 30}
    assert collect_tuples(registry.former_ids()) == [(20, 10)]
    assert collect_tuples(registry.homes(), "home_id", "area", "merged_homes") == [
        (10, 72, 1),
        (30, 70, 0),
    ]

    assert update_and_get_home_ids(listing(40, 3, area=72, price=900.0)) == {
        5: 5,
        10: 10,
        20: 20,
        30: 30,
    }
    assert registry.former_ids().isEmpty()
