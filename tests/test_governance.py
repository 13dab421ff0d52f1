"""Test that extracts and views expose only the permitted columns."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.odd_tables import SCHEMAS
from tests.support import make_df
from tillhouse.governance.extracts import governed_view, publish_extracts

GRANTS = [
    ("all/of it", "CURATED_DB", None, None, "SELECT"),
    ("some", "curated_db", "Sales", "ID", "SELECT"),
    ("some", "curated_db", None, "region", "SELECT"),
    ("some", "curated_db", "sales", "email", "DESCRIBE"),
    ("some", "raw_db", None, None, "SELECT"),
    ("SOME", "curated_db", "sales", "email", "SELECT"),
    ("none", "curated_db", "sales", "gone", "SELECT"),
]


@pytest.fixture
def sales(spark):
    # The email address is synthetic.
    return make_df(
        spark, [("1", "N", "a@mail.example")], "id string, region string, email string"
    )


@pytest.fixture
def grants(spark):
    return make_df(spark, GRANTS, SCHEMAS["lake_grants"])


def test_extracts_exclude_unauthorized_columns(spark, sales, grants, tmp_path):
    paths = publish_extracts(
        sales, grants, ["all/of it", "some", "none", "stranger"], str(tmp_path)
    )
    columns = {
        principal: spark.read.parquet(path).columns for principal, path in paths.items()
    }
    assert columns == {"all/of it": ["id", "region", "email"], "some": ["id", "region"]}
    assert len({Path(path).parent for path in paths.values()}) == 1


def test_governed_view_denies_access_by_default(sales, grants):
    assert governed_view(sales, grants, "some").columns == ["id", "region"]
    with pytest.raises(PermissionError):
        governed_view(sales, grants, "stranger")
