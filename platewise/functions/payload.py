"""Build and decode the bronze payload column `data`, a flat object mapping header names to cell text.

Bronze stores it as a VARIANT and exports store it as a JSON string. The readers take the DataFrame so they can
detect the type from its schema.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType


def variant_pack(headers: Column, cells: Column) -> Column:
    """Build a record's VARIANT payload from parallel arrays of header names and cells.

    Empty and missing cells become null. Cells without a header name, such as extra trailing cells, are dropped.
    """
    entries = F.zip_with(
        headers,
        cells,
        lambda name, cell: F.struct(name.alias("name"), F.when(cell != "", cell)),
    )
    return F.to_variant_object(
        F.map_from_entries(F.filter(entries, lambda entry: F.isnotnull(entry["name"])))
    )


def _is_variant(bronze: DataFrame) -> bool:
    return isinstance(bronze.schema["data"].dataType, VariantType)


def _decode_payload(bronze: DataFrame, target_type: StructType | MapType) -> Column:
    return (
        F.col("data").cast(target_type)
        if _is_variant(bronze)
        else F.from_json("data", target_type)
    )


def payload_struct(bronze: DataFrame, headers: Iterable[str]) -> Column:
    """Decode the given headers into a struct of strings in one pass. Keys match exactly; missing keys yield null."""
    return _decode_payload(
        bronze, StructType([StructField(header, StringType()) for header in headers])
    )


def payload_map(bronze: DataFrame) -> Column:
    """Decode the full payload into a string-to-string map."""
    return _decode_payload(bronze, MapType(StringType(), StringType()))


def payload_variant(bronze: DataFrame) -> Column:
    """Return the payload as a VARIANT, the bronze storage type."""
    return F.col("data") if _is_variant(bronze) else F.parse_json("data")


def payload_json(bronze: DataFrame) -> Column:
    """Return the payload as JSON: unchanged if already a string, otherwise compact with keys in code-point order."""
    if not _is_variant(bronze):
        return F.col("data")
    return F.to_json(
        F.map_from_entries(F.sort_array(F.map_entries(payload_map(bronze))))
    )
