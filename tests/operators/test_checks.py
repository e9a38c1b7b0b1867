import pytest

from tests.support import collect_rows
from tillhouse.errors import CheckFailedError
from tillhouse.operators.checks import (
    accepted_values,
    not_null,
    relationships,
    validate_key,
    run_checks,
    unique,
)
from tillhouse.operators.frames import literal_rows


@pytest.fixture
def orders(spark):
    rows = [
        ("o1", "open", [{"sku": "a"}, None]),
        ("o1", "open", [{"sku": "a"}, {"sku": "x"}]),
        ("o1", "OPEN", None),
        (None, None, []),
        (None, "", []),
    ]
    return literal_rows(
        spark, "id string, status string, lines array<struct<sku string>>", rows
    )


def test_each_check_type_reports_its_failures(spark, orders):
    tables = {
        "orders": orders,
        "products": literal_rows(
            spark, "sku string", [("a",), ("a",), ("b",), (None,)]
        ),
    }
    tables["nothing"] = orders.limit(0)
    checks = [
        *not_null("orders", "id", "lines.sku"),
        *unique("orders", "id", "id|status", "lines.sku"),
        *accepted_values("orders", "status", "open", "closed"),
        *relationships("orders", "lines.sku", "products.sku"),
        *not_null("nothing", "id"),
    ]
    assert collect_rows(run_checks(tables, checks)) == [
        ("nothing", "id", "not_null", 0, 0, True),
        ("orders", "id", "not_null", 5, 2, False),
        ("orders", "id", "unique", 5, 1, False),
        ("orders", "id|status", "unique", 5, 1, False),
        ("orders", "lines.sku", "not_null", 4, 1, False),
        ("orders", "lines.sku", "relationships", 4, 1, False),
        ("orders", "lines.sku", "unique", 4, 1, False),
        ("orders", "status", "accepted_values", 5, 2, False),
    ]


def test_validate_key_rejects_nulls_and_optionally_duplicates(orders):
    non_null_df = orders.dropna(subset=["id"])
    assert validate_key(non_null_df, ["id"], "orders", is_unique=False) == 3
    with pytest.raises(CheckFailedError):
        validate_key(non_null_df, ["id"], "orders")
    with pytest.raises(CheckFailedError):
        validate_key(orders, ["id"], "orders", is_unique=False)
