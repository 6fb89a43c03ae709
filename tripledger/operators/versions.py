"""Compute field-level diffs between versions of a trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField

from tripledger.schemas import JOBS_SCHEMA, LEGS_SCHEMA

_SQL_TYPES_BY_KIND = {"text": "string", "time": "timestamp_ntz", "number": "double"}
_JOB_FIELDS = [field for field in JOBS_SCHEMA if field.name != "job_id"]
_LEG_FIELDS = [
    field for field in LEGS_SCHEMA if field.name not in ("leg_id", "job_id", "leg")
]


def job_values_struct() -> Column:
    """Build a struct of a job's non-key columns, for ``diff_trip_members``."""
    return struct(*(field.name for field in _JOB_FIELDS))


def collect_leg_values() -> Column:
    """Aggregate leg rows into a sorted array of structs, matching the format of parsed trips."""
    return sort_array(
        collect_list(struct("leg", *(field.name for field in _LEG_FIELDS)))
    )


def diff_trip_members(version_pairs: DataFrame) -> DataFrame:
    """Return one row per ``leg`` and ``member`` where ``sent_job`` or ``sent_legs`` differs from its ``kept_`` version.

    Leg 0 represents the job. ``change`` is ``added`` or ``removed`` if only one version has the leg, else ``changed``.
    The two values are returned in the column pair for their data type. Other columns pass through.
    """
    version_cols = ("kept_job", "sent_job", "kept_legs", "sent_legs")

    def pair_leg_versions(leg_number: Column) -> Column:
        kept_leg, sent_leg = (
            get(F.filter(legs_col, lambda leg: leg.leg == leg_number), 0)
            for legs_col in version_cols[2:]
        )
        return struct(
            leg_number.alias("leg"), kept_leg.alias("kept"), sent_leg.alias("sent")
        )

    leg_pairs = transform(
        array_union("kept_legs.leg", "sent_legs.leg"), pair_leg_versions
    )
    leg_diffs = flatten(
        transform(
            leg_pairs,
            lambda pair: _diff_fields(pair.leg, pair.kept, pair.sent, _LEG_FIELDS),
        )
    )
    job_diffs = _diff_fields(lit(0), col("kept_job"), col("sent_job"), _JOB_FIELDS)
    passthrough_cols = (
        name for name in version_pairs.columns if name not in version_cols
    )
    changed_pairs = version_pairs.filter(
        "kept_job != sent_job OR kept_legs != sent_legs"
    )
    return changed_pairs.select(*passthrough_cols, inline(concat(job_diffs, leg_diffs)))


def _diff_fields(
    leg_number: Column,
    kept_version: Column,
    sent_version: Column,
    fields: list[StructField],
) -> Column:
    change_type = (
        when(kept_version.isNull(), "added")
        .when(sent_version.isNull(), "removed")
        .otherwise("changed")
    )

    def diff_field(field: StructField) -> Column:
        value_cols = (
            (
                version[field.name]
                if field.dataType.typeName() == data_type
                else lit(None).cast(data_type)
            ).alias(f"{side}_{kind}")
            for kind, data_type in _SQL_TYPES_BY_KIND.items()
            for side, version in (("kept", kept_version), ("sent", sent_version))
        )
        diff = struct(
            leg_number.alias("leg"),
            lit(field.name).alias("member"),
            change_type.alias("change"),
            *value_cols,
        )
        return when(
            ~kept_version[field.name].eqNullSafe(sent_version[field.name]), diff
        )

    return array_compact(array(*map(diff_field, fields)))
