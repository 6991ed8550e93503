"""Exact and fuzzy matching of cast names to performer profiles."""

from pyspark.sql import DataFrame

from castnet.operators.reduce import summarize, union_all
from castnet.operators.skew import salted_join
from castnet.sources.scratch import checkpoint

# Edit codes for how a cast name differs from a known slug. A substitution is coded by its position.
_EXTRA_CHARACTER = -1
_MISSING_CHARACTER = -2


def match_cast_names(casts: DataFrame, performer_records: DataFrame) -> DataFrame:
    """Match cast slugs to profiles: `exact`, `near` (edit distance 1), `ambiguous` or `unmatched`.

    Uses symmetric deletion: two slugs are one edit apart if deleting a character from one, or from
    the same position in both, makes them equal. Each such pair shares exactly one join key. Known
    slugs are counted per variant before the join, so similar names are never compared pairwise.
    """
    known_slugs = checkpoint(
        performer_records.filter("slug != ''").select("slug").distinct()
    )
    cast_slugs = summarize(
        casts.selectExpr("explode(members) AS slug"), ["slug"], videos="count(*)"
    )
    cast_slugs = checkpoint(
        cast_slugs.join(
            known_slugs.selectExpr("slug", "true AS is_known"), "slug", "left"
        )
    )

    known_variants = summarize(
        _generate_deletion_variants(
            known_slugs, shortened=_MISSING_CHARACTER, whole=_EXTRA_CHARACTER
        ),
        ["edit", "variant"],
        candidates="count(*)",
        nearest="min(slug)",
    )
    unmatched_variants = _generate_deletion_variants(
        cast_slugs.filter("is_known IS NULL"),
        shortened=_EXTRA_CHARACTER,
        whole=_MISSING_CHARACTER,
    )
    fuzzy_matches = summarize(
        salted_join(unmatched_variants, known_variants, ["edit", "variant"]),
        ["slug"],
        found="int(sum(candidates))",
        nearest="min(nearest)",
    )
    return cast_slugs.join(fuzzy_matches, "slug", "left").selectExpr(
        "slug AS cast_slug",
        "videos",
        """CASE WHEN is_known THEN 'exact' WHEN found = 1 THEN 'near'
                WHEN found > 1 THEN 'ambiguous' ELSE 'unmatched' END AS match_kind""",
        "CASE WHEN is_known THEN slug WHEN found = 1 THEN nearest END AS matched_slug",
        "if(is_known, 1, coalesce(found, 0)) AS candidates",
    )


def _generate_deletion_variants(
    slugs: DataFrame, shortened: int, whole: int
) -> DataFrame:
    """Return `(slug, edit, variant)` for each unchanged slug and its single-character deletions."""
    deletions = slugs.selectExpr("slug", "explode(sequence(1, length(slug))) AS place")
    # Deleting any character of a run such as "ll" gives the same variant, so count only the last.
    is_run_end = "substr(slug, place, 1) != substr(slug, place + 1, 1)"
    return union_all(
        [
            deletions.selectExpr(
                "slug",
                f"explode(if({is_run_end}, array(place, {shortened}), array(place))) AS edit",
                "left(slug, place - 1) || substr(slug, place + 1) AS variant",
            ),
            slugs.selectExpr("slug", f"{whole} AS edit", "slug AS variant"),
        ]
    )
