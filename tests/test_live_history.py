"""Tests that streaming churn scoring trains on its persisted history. All data is synthetic."""

from unittest import mock

import pytest

from tests.comparing import assert_rows_equal
from tests.samples import SMALL_SHOP, create_lines_df
from tests.stopping import Stopped
from tillmark.operators import cleaning
from tillmark.operators.churn import churn_dataset
from tillmark.operators.features import preaggregate_lines
from tillmark.plans.deliveries import CustomerFeatureStore
from tillmark.queries import streams


def test_history_is_not_deduplicated_again_for_training(
    spark, small_shop, tmp_path, monkeypatch
):
    create_lines_df(spark, SMALL_SHOP).write.parquet(
        str(tmp_path / "invoice_lines.parquet")
    )
    monkeypatch.setattr(
        cleaning,
        "drop_duplicate_lines",
        lambda _: pytest.fail("cleaned outside the ledger"),
    )
    with mock.patch.object(
        streams, "fit_logistic", side_effect=Stopped
    ) as mock_fit, pytest.raises(Stopped):
        streams.stream_churn_scoring(spark, str(tmp_path), str(tmp_path / "scores"))
    assert_rows_equal(mock_fit.call_args.args[0], churn_dataset(small_shop))


def test_partially_loaded_feature_store_returns_full_history(
    spark, small_shop, tmp_path
):
    feature_store = CustomerFeatureStore(spark, str(tmp_path))
    feature_store.apply("early", create_lines_df(spark, SMALL_SHOP[:4]))
    assert_rows_equal(
        feature_store.start_from(create_lines_df(spark, SMALL_SHOP)),
        preaggregate_lines(small_shop),
    )
