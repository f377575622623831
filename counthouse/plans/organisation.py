"""The bank's hierarchy: networks, regions, areas and branches (levels 1 to 4), and client units."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from counthouse.sources.catalog import Sources

LABELLED_LEVELS = (
    ("c_rede", "d_rede"),
    ("c_regiao", "d_regiao"),
    ("c_area", "d_area"),
    ("c_orgao_resp", "d_orgao_resp"),
)
LABELLED_PATH_COLUMNS = tuple(chain.from_iterable(LABELLED_LEVELS))
PATH_COLUMNS = tuple(code for code, _ in LABELLED_LEVELS)
HIERARCHY_LEVELS = tuple((code,) for code in PATH_COLUMNS)

# Sentinel codes that the source systems use for records with no client unit.
PLACEHOLDER_UNITS = (0, 999_999_999)


def is_real_unit() -> Column:
    return ~col("c_nuc").isin(*PLACEHOLDER_UNITS)


def get_labelled_branches(sources: Sources) -> DataFrame:
    """Join branches to their area, region and network labels, dropping unmatched branches.

    All three join keys come from the branch row, because a branch may belong to a different region
    than the rest of its area.
    """
    return (
        sources.lookup("l_orgao")
        .join(sources.lookup("l_area"), "c_area")
        .join(sources.lookup("l_regiao"), "c_regiao")
        .join(sources.lookup("l_rede"), "c_rede")
    )
