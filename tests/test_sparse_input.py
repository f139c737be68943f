"""Test that queries handle empty tables and models handle insufficient training history."""

import pytest

from rentlake.queries import models
from rentlake.queries.catalog import QUERIES
from tests.builders import listing, reading
from tests.odd_tables import write_tables
from tests.support import running_queries, get_selected_names, collect_tuples


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, request):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    with running_queries(
        spark,
        empty_dir,
        get_selected_names(request, test_empty_tables_give_an_empty_result),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_an_empty_result(results, name):
    assert results[name].result().num_rows == 0


@pytest.mark.parametrize(
    "name", ["rent_model", "impute_area", "delisting_model", "field_classifier"]
)
def test_single_day_of_history_yields_no_predictions(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, {"raw_listings": [listing(1)], "card_texts": [reading(1)]}
    )
    assert QUERIES[name](spark, data_dir).collect() == []


def test_models_handle_single_training_example(spark, tmp_path):
    rows = [listing(1, 1), listing(2, 2), listing(3, 16, area=None)]
    data_dir = write_tables(
        tmp_path, {"raw_listings": rows, "card_texts": [reading(1, 1), reading(2, 2)]}
    )
    assert collect_tuples(models.rent_model(spark, data_dir), "predicted_price") == [
        (pytest.approx(1500),)
    ]
    assert collect_tuples(models.impute_area(spark, data_dir), "filled_area") == [
        (pytest.approx(70),)
    ]
    assert collect_tuples(
        models.delisting_model(spark, data_dir), "gone", "probability"
    ) == [(True, 0.5)]
    assert (
        models.field_classifier(spark, data_dir)
        .filter("field_name = predicted_field")
        .count()
        == 5
    )
