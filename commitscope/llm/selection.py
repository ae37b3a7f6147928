"""Documents left after an operator's decisions, with all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.llm.exact_dedup import duplicate_groups
from commitscope.llm.mixing import mixed_rows
from commitscope.llm.near_dedup import near_duplicates
from commitscope.llm.storage import keep
from commitscope.llm.toxicity import SeverityModel, severity_of

SLOTS = 1 << 20


def clean_documents(documents: DataFrame, model: SeverityModel, text_col: str = "text", toxic_from: float = 0.5) -> DataFrame:
    """Rows whose expected severity is below ``toxic_from``; texts without known features stay."""
    return documents.where(severity_of(model, text_col) < toxic_from)


def distinct_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: the one with the largest id.  Rows that repeat its id are reduced to one."""
    groups = keep(duplicate_groups(documents, id_col, text_col), "duplicate-groups")
    left = _without(documents, groups, id_col)
    repeated = groups.where("kept").groupBy(id_col).count().where("count > 1")
    return left.dropDuplicates([id_col, text_col]) if repeated.take(1) else left


def dissimilar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return _without(documents, keep(near_duplicates(documents, id_col, text_col), "near-groups"), id_col)


def mixed_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """Each document as often as the mix of the sources takes it; some are left out, some come twice."""
    return mixed_rows(documents, id_col, text_col, source_col)


def _without(documents: DataFrame, decisions: DataFrame, id_col: str) -> DataFrame:
    """Rows whose id is not among those dropped.

    Most rows are settled where they are read: their ids fall outside the at most ``SLOTS`` hash
    slots of the dropped ids.  Only the others are shuffled with their texts for the exact look-up.
    """
    dropped = decisions.where("not kept").select(id_col).distinct()
    slot = F.pmod(F.xxhash64(F.col(id_col)), F.lit(SLOTS))
    slots = F.broadcast(dropped.select(slot.alias("_slot")).distinct())
    settled = documents.join(slots, slot == F.col("_slot"), "left_anti")
    doubtful = documents.join(slots, slot == F.col("_slot"), "left_semi")
    return settled.union(doubtful.join(dropped, id_col, "left_anti").select(*documents.columns))
