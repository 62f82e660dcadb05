"""Text clean-up of configuration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bomflow.schemas import CONFIG_BANNER


def strip_banner(c: Column | str, banner: str = CONFIG_BANNER) -> Column:
    """Remove every exact, case-sensitive occurrence of ``banner``; nothing is trimmed, null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(col, F.lit(banner), F.lit(""))
