"""Series codes of the form ``<agg_code>,0,<agg_period>/<L1>,<L2>,<L3>,<L4>/<variable>``.

Known values: variable ``B12101`` is temperature and ``B13011`` total precipitation; aggregation code 1 is an
accumulation, 2 a maximum and 3 a minimum; periods are 86400 (daily), 3600 (hourly) or 900 (15 minutes)
seconds. The pattern is searched anywhere in the text and takes a single digit for the code, so
``254,0,0/...`` decodes with code 4.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 agg_code, 2 agg_period, 3-6 levels L1..L4, 7 variable. ``(?d)``: only LF ends a line for ``.``.
SERIES_CODE_PATTERN = r"(?d)(\d),0,(\d+)/([^,]+),([^,]+),([^,]+),([^,]+)/(.*)"

TEMPERATURE = "B12101"
PRECIPITATION = "B13011"
ACCUMULATION, MAXIMUM, MINIMUM = 1, 2, 3
DAILY, HOURLY, QUARTER_HOUR = 86400, 3600, 900

DECODED_FIELDS = ("agg_code", "agg_period", "L1", "L2", "L3", "L4", "variable")


def decode_code(code: Column) -> dict[str, Column]:
    """The seven decoded fields of a series code column; all null when the pattern does not match."""
    matched = code.rlike(SERIES_CODE_PATTERN)

    def group(i: int) -> Column:
        return F.when(matched, F.regexp_extract(code, SERIES_CODE_PATTERN, i))

    return {
        "agg_code": group(1).try_cast("int"),
        "agg_period": group(2).try_cast("int"),
        "L1": group(3),
        "L2": group(4),
        "L3": group(5),
        "L4": group(6),
        "variable": group(7),
    }
