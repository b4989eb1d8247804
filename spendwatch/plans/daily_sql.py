"""DuckDB reference queries for the nightly run."""

from spendwatch.plans.shared_sql import (
    FACT_SPIKES_CTE,
    PARSED_LINES_CTE,
    REPORT_COLUMNS,
    build_facts_cte,
)

_LOADED_FACTS_CTE = f"""{PARSED_LINES_CTE},
kept AS (
    SELECT * FROM lines WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id_transaccion ORDER BY secuencia) = 1),
{build_facts_cte("kept")}"""

DAILY_STAR_LOAD = f"WITH {_LOADED_FACTS_CTE} SELECT * FROM facts"

DAILY_FRAUD_RUN = (
    f"WITH {_LOADED_FACTS_CTE}, {FACT_SPIKES_CTE} SELECT {REPORT_COLUMNS} FROM spikes"
)
