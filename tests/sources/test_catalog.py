import pytest

from tillhouse.sources.catalog import RAW_CONTRACTS
from tillhouse.sources.contracts import LOAD_COLUMNS
from tillhouse.sources.schemas import parse_schema


def test_catalog_is_complete():
    contracts = RAW_CONTRACTS.values()
    assert len(contracts) == 53
    assert sum(contract.key is not None for contract in contracts) == 36
    assert sum(len(contract.references) for contract in contracts) == 32
    assert sum(bool(contract.cluster_by) for contract in contracts) == 22
    assert sum(contract.warn_after_hours is not None for contract in contracts) == 23


@pytest.mark.usefixtures("spark")
def test_contracts_reference_existing_columns_and_parent_keys():
    for contract in RAW_CONTRACTS.values():
        columns = {
            contract.key,
            contract.partition_by,
            *contract.cluster_by,
            *contract.required,
            *contract.unique,
        }
        columns |= {*contract.references, *parse_schema(LOAD_COLUMNS).names}
        assert columns - {None} <= set(contract.schema.names), contract.name
        for reference in contract.references.values():
            parent_table, parent_key = reference.split(".")
            assert RAW_CONTRACTS[parent_table].key == parent_key, contract.name
