"""Table contracts for the entire raw layer, one module per source."""

from tillhouse.sources.catalog import common, marketplace, stores, web_shop, wholesale
from tillhouse.sources.contracts import TableContract

_MODULES = {
    "marketplace": marketplace,
    "web_shop": web_shop,
    "stores": stores,
    "wholesale": wholesale,
    "common": common,
}

CONTRACTS_BY_SOURCE = {
    source: [
        value for value in vars(module).values() if isinstance(value, TableContract)
    ]
    for source, module in _MODULES.items()
}

RAW_CONTRACTS = {
    contract.name: contract
    for contracts in CONTRACTS_BY_SOURCE.values()
    for contract in contracts
}
