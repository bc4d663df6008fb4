"""Convert exports from external systems to the input table schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from afterfill.operators.relational.frames import project
from afterfill.sources.schemas import SCHEMAS

# A blotter dump's file name holds the snapshot date and time, followed by the time it was read.
DUMP_NAME_PATTERN = r"^day([0-9]{8})_s\.([0-9]{6})_r\.[0-9]{6}\.csv$"
# The wide FX table has one column with this prefix per currency.
FX_COLUMN_PREFIX = "XRATE_USD"


def read_blotter_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of the order system's CSV dumps, which share one header, into the ``blotter_snapshots`` schema."""
    dumps_df = spark.read.csv(
        folder,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        pathGlobFilter="day*.csv",
    )
    input_columns = {name.lower() for name in dumps_df.columns}
    column_exprs = {}
    for field in StructType.fromDDL(SCHEMAS["blotter_snapshots"]):
        raw_value = field.name if field.name in input_columns else "NULL"
        # Integers may be formatted as decimals, such as 20241021.0.
        value = (
            f"try_cast({raw_value} AS decimal(19,0))"
            if isinstance(field.dataType, IntegralType)
            else raw_value
        )
        column_exprs[field.name] = (
            f"try_cast({value} AS {field.dataType.simpleString()})"
        )
    snapshot_time = (
        f"regexp_replace(_metadata.file_name, r'{DUMP_NAME_PATTERN}', '$1$2')"
    )
    column_exprs["snapshot_at"] = f"to_timestamp_ntz({snapshot_time}, 'yyyyMMddHHmmss')"
    return project(
        dumps_df.filter(f"_metadata.file_name RLIKE r'{DUMP_NAME_PATTERN}'"),
        **column_exprs,
    )


def unpivot_fx(wide_df: DataFrame, date_column: str = "date") -> DataFrame:
    """Unpivot a table with one row per date and one column per currency into ``fx`` rows to union with ``ref_data``."""
    rate_columns = [
        name for name in wide_df.columns if name.upper().startswith(FX_COLUMN_PREFIX)
    ]
    return project(
        wide_df.unpivot(date_column, rate_columns, "rate_name", "fx").filter(
            "fx IS NOT NULL"
        ),
        ref_id="0L",
        ref_kind="'fx'",
        ref_date=date_column,
        currency=f"upper(substring(rate_name, {len(FX_COLUMN_PREFIX) + 1}))",
        fx="double(fx)",
    )
