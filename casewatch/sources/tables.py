"""Named Parquet tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 36 raw extract fields, in extract order.
RAW_FIELDS: tuple[str, ...] = (
    "NU_NOTIFIC", "DT_NOTIFIC", "SEM_NOT", "DT_SIN_PRI", "SEM_PRI", "SG_UF_NOT", "ID_MUNICIP",
    "CO_MUN_NOT", "CS_SEXO", "DT_NASC", "NU_IDADE_N", "TP_IDADE", "CS_GESTANT", "CS_RACA",
    "CS_ETINIA", "SG_UF", "CO_MUN_RES", "FEBRE", "TOSSE", "SATURACAO", "HOSPITAL", "DT_INTERNA",
    "UTI", "DT_ENTUTI", "DT_SAIDUTI", "SUPORT_VEN", "VACINA", "VACINA_COV", "DOSE_1_COV",
    "CLASSI_FIN", "CLASSI_OUT", "EVOLUCAO", "DT_EVOLUCA", "DT_ENCERRA", "DT_DIGITA", "OBSERVA",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
