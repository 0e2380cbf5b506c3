"""Operators over the tag catalog.

The catalog is small and fixed in size, so its joins are broadcast by
Spark's own size check. Only resolved tag definitions are ever collected to
the driver, because plans need their codes and queries as literals; user
rows never are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.functions.values import (
    INDEX_TABLES,
    VALUE_TYPES,
    CatalogError,
    is_identifier,
)
from tagweave.session import scratch_dir
from tagweave.sources.catalog import Catalog

VALID_TYPE_CODES = tuple(VALUE_TYPES)


def enabled_tags(tag_info: DataFrame, task_info: DataFrame) -> DataFrame:
    """Tags whose task exists with status exactly '1'; each tag once.

    A semi join keeps each tag once even if task ids repeat.
    """
    on = task_info.where(F.col("task_status") == F.lit("1")).select(
        F.col("id").alias("_task_id")
    )
    return tag_info.join(on, tag_info["tag_task_id"] == on["_task_id"], "left_semi")


def enabled_tag_columns(catalog: Catalog) -> DataFrame:
    """Enabled tags with their own id, code, type code and task id."""
    return enabled_tags(catalog.tag_info, catalog.task_info).select(
        "id", "tag_code", "tag_value_type", "tag_task_id"
    )


def rule_labels(task_tag_rule: DataFrame, tag_info: DataFrame) -> DataFrame:
    """Each rule with the label text it writes: the name of its label tag.

    Rules whose label id is NULL or names no tag are dropped.
    """
    labels = tag_info.select(
        F.col("id").alias("_label_id"), F.col("tag_name").alias("sub_tag_value")
    )
    return task_tag_rule.join(
        labels, task_tag_rule["sub_tag_id"] == labels["_label_id"], "inner"
    ).select("id", "task_id", "query_value", "sub_tag_id", "sub_tag_value")


def tag_for_task(catalog: Catalog, task_id: int) -> DataFrame:
    """The tag a task computes: the lowest tag id pointing at the task.

    Raises when the task is unknown or no tag points at it.
    """
    if catalog.task_info.where(F.col("id") == F.lit(task_id)).limit(1).count() == 0:
        raise CatalogError(f"task {task_id} does not exist")
    tags = catalog.tag_info.where(F.col("tag_task_id") == F.lit(task_id))
    if tags.limit(1).count() == 0:
        raise CatalogError(f"no tag is computed by task {task_id}")
    return tags.orderBy("id").limit(1).select(
        "id", "tag_code", "tag_name", "tag_value_type", "tag_task_id"
    )


def task_lookup(catalog: Catalog, task_id: int) -> DataFrame:
    """One task's definition by id, enabled or not; an unknown id raises."""
    task = catalog.task_info.where(F.col("id") == F.lit(task_id))
    if task.limit(1).count() == 0:
        raise CatalogError(f"task {task_id} does not exist")
    return task.orderBy("id").limit(1).select("id", "task_name", "task_status", "task_sql")


def index_table_expr(type_code) -> F.Column:
    """Index table of a type code; any other code raises when evaluated."""
    lookup = F.create_map(*[F.lit(x) for kv in INDEX_TABLES.items() for x in kv])
    return F.when(type_code.isin(*VALID_TYPE_CODES), F.element_at(lookup, type_code)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("tag has an unknown value type code: "),
                F.coalesce(type_code, F.lit("NULL")),
            )
        )
    )


def tags_by_value_type(catalog: Catalog) -> DataFrame:
    """Route enabled tags to the index table of their value type.

    ``position`` is the 1-based rank by id among the tags of one index table.
    """
    routed = enabled_tag_columns(catalog).select(
        "id",
        F.lower("tag_code").alias("column_name"),
        index_table_expr(F.col("tag_value_type")).alias("index_table"),
    )
    rank = Window.partitionBy("index_table").orderBy("id")
    return routed.withColumn("position", F.row_number().over(rank).cast("int"))


def _defect(df: DataFrame, kind: str, subject: str) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), F.col(subject).cast("bigint").alias("subject"))


def catalog_validation_report(catalog: Catalog) -> DataFrame:
    """Every catalog defect that would make a daily run fail or silently differ."""
    tags, tasks, rules = catalog.tag_info, catalog.task_info, catalog.task_tag_rule
    task_ids = tasks.select(F.col("id").alias("_tid"))
    tag_ids = tags.select(F.col("id").alias("_gid"))
    with_task = tags.where(F.col("tag_task_id").isNotNull())

    unknown_task = with_task.join(
        task_ids, with_task["tag_task_id"] == task_ids["_tid"], "left_anti"
    )
    first_on_task = Window.partitionBy("tag_task_id")
    shared_task = with_task.withColumn("_first", F.min("id").over(first_on_task)).where(
        F.col("id") > F.col("_first")
    )
    bad_type = with_task.where(
        ~F.coalesce(F.col("tag_value_type").isin(*VALID_TYPE_CODES), F.lit(False))
    )
    bad_code = with_task.where(~is_identifier(F.col("tag_code")))
    used = tags.select(F.col("tag_task_id").alias("_used")).where(F.col("_used").isNotNull())
    unused_task = tasks.join(used, tasks["id"] == used["_used"], "left_anti")
    missing_label = rules.join(
        tag_ids, rules["sub_tag_id"] == tag_ids["_gid"], "left_anti"
    )
    null_key = rules.where(F.col("query_value").isNull())
    first_key = Window.partitionBy("task_id", "query_value")
    duplicate_key = (
        rules.where(F.col("query_value").isNotNull())
        .withColumn("_first", F.min("id").over(first_key))
        .where(F.col("id") > F.col("_first"))
    )
    parents = tags.where(F.col("parent_tag_id").isNotNull())
    orphan_parent = parents.join(
        tag_ids, parents["parent_tag_id"] == tag_ids["_gid"], "left_anti"
    )
    parts = [
        _defect(unknown_task, "unknown_task", "id"),
        _defect(shared_task, "shared_task", "id"),
        _defect(bad_type, "bad_type", "id"),
        _defect(bad_code, "bad_code", "id"),
        _defect(unused_task, "unused_task", "id"),
        _defect(missing_label, "missing_label", "id"),
        _defect(null_key, "null_key", "id"),
        _defect(duplicate_key, "duplicate_key", "id"),
        _defect(orphan_parent, "orphan_parent", "id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def tag_resolution(catalog: Catalog) -> DataFrame:
    """Every tag with a task id, resolved to its task, type and rule count.

    ``problem`` is NULL for a usable tag, else the first that applies of
    'unknown_task', 'shared_task', 'bad_type', 'bad_code', 'no_query'.
    ``rule_count`` counts the task's rules with a key and an existing label.
    ``enabled`` is true for a usable tag whose task has status '1'.
    """
    tags = catalog.tag_info.where(F.col("tag_task_id").isNotNull())
    tasks = catalog.task_info.select(
        F.col("id").alias("_tid"),
        F.col("task_status"),
        F.col("task_sql"),
        F.lit(True).alias("_task_found"),
    )
    usable_rules = (
        rule_labels(catalog.task_tag_rule, catalog.tag_info)
        .where(F.col("query_value").isNotNull())
        .groupBy(F.col("task_id").alias("_rtid"))
        .agg(F.count(F.lit(1)).alias("rule_count"))
    )
    first_on_task = Window.partitionBy("tag_task_id")
    joined = (
        tags.withColumn("_first", F.min("id").over(first_on_task))
        .join(tasks, tags["tag_task_id"] == tasks["_tid"], "left")
        .join(usable_rules, F.col("tag_task_id") == F.col("_rtid"), "left")
    )
    problem = (
        F.when(F.col("_task_found").isNull(), F.lit("unknown_task"))
        .when(F.col("id") > F.col("_first"), F.lit("shared_task"))
        .when(
            ~F.coalesce(F.col("tag_value_type").isin(*VALID_TYPE_CODES), F.lit(False)),
            F.lit("bad_type"),
        )
        .when(~is_identifier(F.col("tag_code")), F.lit("bad_code"))
        .when(
            F.col("task_sql").isNull() | ~F.col("task_sql").rlike(r"\S"),
            F.lit("no_query"),
        )
    )
    return joined.select(
        F.col("id").alias("tag_id"),
        F.lower("tag_code").alias("table_name"),
        F.col("tag_task_id").alias("task_id"),
        "task_status",
        "tag_value_type",
        F.coalesce(F.col("rule_count"), F.lit(0)).cast("bigint").alias("rule_count"),
        problem.alias("problem"),
        "tag_code",
        "tag_name",
        "task_sql",
    ).select(
        "*",
        (F.col("problem").isNull() & (F.col("task_status") == F.lit("1")))
        .alias("enabled")
    )


def load_tag_catalog_report(catalog: Catalog) -> DataFrame:
    """Per tag with a task: its table, task, status, type, rules and problem."""
    return tag_resolution(catalog).select(
        "tag_id",
        "table_name",
        "task_id",
        "task_status",
        "tag_value_type",
        "rule_count",
        F.coalesce(F.col("enabled"), F.lit(False)).alias("enabled"),
        "problem",
    )


@dataclass(frozen=True)
class TagDef:
    """One resolved tag: what a job needs to compute, store and index it."""

    id: int
    code: str
    name: str
    value_type: str
    task_id: int
    task_sql: str | None
    task_status: str | None

    @property
    def table_name(self) -> str:
        return self.code.lower()


def _tag_defs(df: DataFrame) -> list[TagDef]:
    rows = df.orderBy("id").collect()
    return [
        TagDef(
            id=r["id"],
            code=r["tag_code"],
            name=r["tag_name"],
            value_type=r["tag_value_type"],
            task_id=r["tag_task_id"],
            task_sql=r["task_sql"],
            task_status=r["task_status"],
        )
        for r in rows
    ]


def profile_tags(catalog: Catalog) -> list[TagDef]:
    """Enabled tags in ascending id order: the profile's columns."""
    tasks = catalog.task_info.select(
        F.col("id").alias("_tid"), "task_sql", "task_status"
    )
    on = enabled_tags(catalog.tag_info, catalog.task_info)
    joined = on.join(tasks, on["tag_task_id"] == tasks["_tid"], "left")
    return _tag_defs(joined)


def computable_tags(catalog: Catalog) -> tuple[list[TagDef], list[tuple[int, str]]]:
    """Enabled tags a daily run computes, and (tag id, reason) of skipped ones.

    A tag is computed when its task exists with status '1', it is the lowest
    tag id on that task, its type code is '1' to '4', its code is an
    identifier and its task has a query.
    """
    res = tag_resolution(catalog)
    active = res.where(
        F.col("task_status") == F.lit("1")
    )
    rows = active.orderBy("tag_id").collect()
    keep, skipped = [], []
    for r in rows:
        if r["problem"] is None:
            keep.append(
                TagDef(
                    id=r["tag_id"],
                    code=r["tag_code"],
                    name=r["tag_name"],
                    value_type=r["tag_value_type"],
                    task_id=r["task_id"],
                    task_sql=r["task_sql"],
                    task_status=r["task_status"],
                )
            )
        else:
            skipped.append((r["tag_id"], r["problem"]))
    return keep, skipped


def tag_of_task(catalog: Catalog, task_id: int) -> TagDef:
    """The resolved tag a task computes (lowest tag id); raises when there is none."""
    tag = tag_for_task(catalog, task_id)
    task = catalog.task_info.where(F.col("id") == F.lit(task_id)).select(
        F.col("id").alias("_tid"), "task_sql", "task_status"
    )
    return _tag_defs(tag.join(task, tag["tag_task_id"] == task["_tid"], "left"))[0]


def tree_walk(spark: SparkSession, tag_info: DataFrame) -> DataFrame:
    """Walk every tag up its parent links, to any depth.

    One row per (tag, ancestor reached) including the tag itself at step 1.
    The walk stops at a root, at a parent id that names no tag, or where a
    tag would repeat (a cycle). Each round appends to the longest walks those
    that begin at their end, so a chain of n tags takes log2(n) rounds.
    """
    walk = tag_info.select(
        "id", F.col("id").alias("cur"), F.col("parent_tag_id").alias("parent"),
        F.array("tag_name").alias("names"), F.array("id").alias("seen"), F.lit(1).alias("steps"),
    )
    length = 1
    while True:
        path = scratch_dir(spark, "tag-walk")
        walk.write.parquet(path)
        walk = spark.read.schema(walk.schema).parquet(path)
        low, up = walk.where(F.col("steps") == length).alias("low"), walk.alias("up")
        joined = low.join(up, F.col("low.parent") == F.col("up.id")).where(
            ~F.arrays_overlap("low.seen", "up.seen")
        )
        longer = joined.select(
            "low.id", "up.cur", "up.parent", F.concat("up.names", "low.names").alias("names"),
            F.concat("low.seen", "up.seen").alias("seen"), (F.col("low.steps") + F.col("up.steps")).alias("steps"),
        )
        if longer.isEmpty():
            return walk
        walk, length = walk.unionByName(longer), 2 * length


def tag_tree_paths(spark: SparkSession, tag_info: DataFrame) -> DataFrame:
    """Each tag's path of names from its root, its depth and root id.

    Where a parent link is broken or cyclic, ``root_id`` is NULL and the path
    starts at the last tag the walk reached.
    """
    walk = tree_walk(spark, tag_info)
    last = Window.partitionBy("id").orderBy(F.col("steps").desc())
    top = walk.withColumn("_rk", F.row_number().over(last)).where(F.col("_rk") == 1)
    return top.select(
        "id",
        F.when(F.col("parent").isNull(), F.col("cur")).alias("root_id"),
        F.col("steps").cast("int").alias("depth"),
        F.array_join("names", " / ").alias("path"),
    )


def tag_subtree_counts(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """Per inner node: computed tags, enabled ones among them, and labels below it."""
    tags = catalog.tag_info
    walk = tree_walk(spark, tags).where(F.col("steps") > 1)
    enabled_ids = enabled_tags(tags, catalog.task_info).select(
        F.col("id").alias("_eid"), F.lit(True).alias("_enabled")
    )
    levels = tags.select(F.col("id").alias("_did"), F.col("tag_level").alias("_level"))
    below = (
        walk.join(levels, walk["id"] == levels["_did"])
        .join(enabled_ids, walk["id"] == enabled_ids["_eid"], "left")
        .groupBy(F.col("cur").alias("_node"))
        .agg(
            F.count(F.when(F.col("_level") == 3, 1)).alias("computed_tags"),
            F.count(F.when((F.col("_level") == 3) & F.col("_enabled"), 1)).alias(
                "enabled_tags"
            ),
            F.count(F.when(F.col("_level") == 4, 1)).alias("labels"),
        )
    )
    parents = (
        tags.select(F.col("parent_tag_id").alias("_pid"))
        .where(F.col("_pid").isNotNull())
        .distinct()
    )
    nodes = tags.select("id").join(parents, F.col("id") == F.col("_pid"), "left_semi")
    return nodes.join(below, nodes["id"] == below["_node"], "left").select(
        "id",
        F.coalesce("computed_tags", F.lit(0)).cast("bigint").alias("computed_tags"),
        F.coalesce("enabled_tags", F.lit(0)).cast("bigint").alias("enabled_tags"),
        F.coalesce("labels", F.lit(0)).cast("bigint").alias("labels"),
    )
