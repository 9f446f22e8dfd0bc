"""SQL over the stored tables, by schema and name.

``query_tables`` runs any query text. The operational tables are in schema
``oltp``, the warehouse tables in ``olap``, and ``loyalty_tier(points)`` can be
called. The names are views over the parts committed at the time of the call, so
the same text sees the rows of a later load or build. In a catalog that others use
too, choose schema names of your own; a view or table that this module did not make
is never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from innsight.sources.store import TableStore
from innsight.specs import LOAD_ORDER, OPERATIONAL, WAREHOUSE_ORDER, WAREHOUSE_SCHEMAS

GUESTS_BY_COUNTRY_AND_TIER = """
SELECT v.country_name, loyalty_tier(g.loyalty_points) AS loyalty_tier, count(*) AS guests
FROM oltp.guests g JOIN olap.dim_guest v ON v.guest_code = g.guest_code AND v.is_current
GROUP BY v.country_name, loyalty_tier(g.loyalty_points)
"""

# The tier rule as SQL; null points are Platinum.
_LOYALTY_TIER = """
CREATE OR REPLACE TEMPORARY FUNCTION loyalty_tier(points INT) RETURNS STRING
RETURN CASE WHEN points < 500 THEN 'Bronze' WHEN points < 2000 THEN 'Silver' WHEN points < 5000 THEN 'Gold' ELSE 'Platinum' END
"""


_OWN = "innsight.stored_table"


def _define_view(schema: str, table: str, fields: T.StructType, store: TableStore) -> None:
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    parts = [f"SELECT {columns} FROM parquet.`{part}`" for part in store.parts(table)]
    name = f"{schema}.{table}"
    if store.spark.catalog.tableExists(name):
        properties = {r["key"] for r in store.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
        if _OWN not in properties:
            raise ValueError(f"{name} exists and was not made by this library: choose other schema names")
    store.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_OWN}' = 'true') AS " + (" UNION ALL ".join(parts) or f"SELECT {empty} WHERE false"))


def query_tables(op: TableStore, wh: TableStore, text: str = GUESTS_BY_COUNTRY_AND_TIER, schemas: tuple[str, str] = ("oltp", "olap")) -> DataFrame:
    """Rows that the query ``text`` asks for. ``schemas`` name the operational and the
    warehouse tables in it."""
    spark = op.spark
    for schema, store, tables in (
        (schemas[0], op, {t: OPERATIONAL[t].schema for t in LOAD_ORDER}),
        (schemas[1], wh, {t: WAREHOUSE_SCHEMAS[t] for t in WAREHOUSE_ORDER}),
    ):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
        for table, fields in tables.items():
            _define_view(schema, table, fields, store)
    spark.sql(_LOYALTY_TIER)
    return spark.sql(text)
