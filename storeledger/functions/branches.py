"""Branch names, slugs and storage keys.

A branch is configured by a raw display name such as ``Centro`` or
``São Bento - 1``.  Its slug is used as the ``filial`` column and as a folder
in the object keys.  The default branch (no name) has no folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BRANCH = "default"

# Dataset folders and file stems of the two delivered reports.
SELLER_DATASET = "venda_vendedores"
SELLER_FILE_STEM = "venda_vendedores"
SELLER_EXTENSION = ".pdf"
DETAIL_DATASET = "venda_detalhado"
DETAIL_FILE_STEM = "venda_detalhada"
DETAIL_EXTENSION = ".xlsx"


def branch_slug(profile: Column) -> Column:
    """Slug of a raw branch name.

    Null, empty and ``default`` (any case) give ``default``.  Otherwise the
    name is lower-cased and every character that is not a Unicode letter or
    digit becomes ``_`` -- accents and repeated ``_`` are kept, so
    ``São Paulo - 2`` gives ``são_paulo___2``.
    """
    lowered = F.lower(profile)
    return (
        F.when(profile.isNull() | (profile == "") | (lowered == DEFAULT_BRANCH), F.lit(DEFAULT_BRANCH))
        .otherwise(F.regexp_replace(lowered, r"[^\p{L}\p{N}]", "_"))
    )


def branch_prefix(slug: Column) -> Column:
    """Storage folder of a branch slug: ``slug/``, or empty for the default branch."""
    return F.when(slug == DEFAULT_BRANCH, F.lit("")).otherwise(F.concat(slug, F.lit("/")))


def object_key(dataset: str, stem: str, extension: str, slug: Column, day: Column) -> Column:
    """Dated object key ``dataset/<prefix>stem_yyyy-MM-dd<extension>``."""
    return F.concat(
        F.lit(dataset + "/"),
        branch_prefix(slug),
        F.lit(stem + "_"),
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(extension),
    )
