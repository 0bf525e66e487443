"""Digital-object facts of an archive record, computed on the array in place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _count(objs: Column, pred) -> Column:
    return F.when(objs.isNull(), F.lit(0)).otherwise(F.size(F.filter(objs, pred))).cast("int")


def _ends_pdf(c: Column) -> Column:
    return F.coalesce(F.lower(c).endswith(".pdf"), F.lit(False))


def object_count(objs: Column) -> Column:
    """Number of objects (0 when the list is absent)."""
    return F.when(objs.isNull(), F.lit(0)).otherwise(F.size(objs)).cast("int")


def catalog_pdf_url(objs: Column) -> Column:
    """URL of the first object whose URL ends in .pdf (any case), else null."""
    return F.get(F.filter(objs, lambda o: _ends_pdf(o["objectUrl"])), 0)["objectUrl"]


def catalog_image_count(objs: Column) -> Column:
    """Objects whose URL does not end in .pdf; an object without URL counts."""
    return _count(objs, lambda o: ~_ends_pdf(o["objectUrl"]))


def api_is_pdf(o: Column) -> Column:
    return _ends_pdf(o["objectFilename"])


def api_has_pdf(objs: Column) -> Column:
    """Any object whose file name ends in .pdf (any case)."""
    return F.coalesce(F.exists(objs, api_is_pdf), F.lit(False))


def api_pdf_url(objs: Column) -> Column:
    """URL of the last object with a .pdf file name, '' when none or no URL."""
    last = F.try_element_at(F.filter(objs, api_is_pdf), F.lit(-1))
    return F.coalesce(last["objectUrl"], F.lit(""))


def api_image_count(objs: Column) -> Column:
    """Objects whose file name is not a PDF; a missing file name counts."""
    return _count(objs, lambda o: ~api_is_pdf(o))


def master_image_count(objs: Column) -> Column:
    """Non-PDF objects that carry both a non-empty URL and file name."""
    return _count(
        objs,
        lambda o: (F.coalesce(o["objectUrl"], F.lit("")) != "")
        & (F.coalesce(o["objectFilename"], F.lit("")) != "")
        & ~api_is_pdf(o),
    )
