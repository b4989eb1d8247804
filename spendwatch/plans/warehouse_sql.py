"""The spike report over the database star schema, in DuckDB SQL."""

from spendwatch.plans.shared_sql import FACT_SPIKES_CTE, KEYED_FACTS_CTE, REPORT_COLUMNS

DATABASE_STAR_LOAD = f"WITH {KEYED_FACTS_CTE}, {FACT_SPIKES_CTE} SELECT {REPORT_COLUMNS}, tipo_comercio FROM spikes"
