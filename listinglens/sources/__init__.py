"""Table schemas, readers and key checks."""
from listinglens.sources.schemas import (
    ADVERTISEMENT_SCHEMA,
    CITY_SCHEMA,
    FLATS_SCHEMA,
    SCHEMAS,
    SETTLEMENT_TYPE_SCHEMA,
)
from listinglens.sources.tables import (
    ListingTables,
    distinct_advertisements,
    read_advertisement,
    read_city,
    read_flats,
    read_settlement_type,
    table_path,
)

__all__ = [
    "ADVERTISEMENT_SCHEMA",
    "CITY_SCHEMA",
    "FLATS_SCHEMA",
    "SCHEMAS",
    "SETTLEMENT_TYPE_SCHEMA",
    "ListingTables",
    "distinct_advertisements",
    "read_advertisement",
    "read_city",
    "read_flats",
    "read_settlement_type",
    "table_path",
]
