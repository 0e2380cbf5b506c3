"""Catalog reports as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagweave.operators import catalog_ops
from tagweave.sources.catalog import load_catalog


def enabled_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags whose task is enabled: id, code, type code and task id."""
    return catalog_ops.enabled_tag_columns(load_catalog(spark, base_dir))


def rule_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable rule with the label text it writes."""
    catalog = load_catalog(spark, base_dir)
    return catalog_ops.rule_labels(catalog.task_tag_rule, catalog.tag_info)


def tag_for_task(spark: SparkSession, base_dir: str, task_id: int = 301) -> DataFrame:
    """The one tag a task computes (lowest tag id)."""
    return catalog_ops.tag_for_task(load_catalog(spark, base_dir), task_id)


def task_lookup(spark: SparkSession, base_dir: str, task_id: int = 101) -> DataFrame:
    """One task's definition, enabled or not."""
    return catalog_ops.task_lookup(load_catalog(spark, base_dir), task_id)


def tags_by_value_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled tags routed to the index table of their value type."""
    return catalog_ops.tags_by_value_type(load_catalog(spark, base_dir))


def catalog_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog defect that would make a daily run fail or differ."""
    return catalog_ops.catalog_validation_report(load_catalog(spark, base_dir))


def load_tag_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tag with a task, resolved, with the reason an unusable one is skipped."""
    return catalog_ops.load_tag_catalog_report(load_catalog(spark, base_dir))


def tag_tree_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tag's path of names from the root of the tag tree."""
    return catalog_ops.tag_tree_paths(spark, load_catalog(spark, base_dir).tag_info)


def tag_subtree_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed, enabled and label tags below each inner node, at any depth."""
    return catalog_ops.tag_subtree_counts(spark, load_catalog(spark, base_dir))


# -- reference SQL ------------------------------------------------------------------
# DuckDB statements over the catalog tables registered under their own names.

_ENABLED_SQL = "tag_task_id IN (SELECT id FROM task_info WHERE task_status = '1')"

ENABLED_TAGS_SQL = f"""
SELECT id, tag_code, tag_value_type, tag_task_id FROM tag_info WHERE {_ENABLED_SQL}
"""

RULE_LABELS_SQL = """
SELECT r.id, r.task_id, r.query_value, r.sub_tag_id, t.tag_name AS sub_tag_value
FROM task_tag_rule r JOIN tag_info t ON t.id = r.sub_tag_id
"""

TAG_FOR_TASK_SQL = """
SELECT id, tag_code, tag_name, tag_value_type, tag_task_id FROM tag_info
WHERE tag_task_id = 301 ORDER BY id LIMIT 1
"""

TASK_LOOKUP_SQL = "SELECT id, task_name, task_status, task_sql FROM task_info WHERE id = 101"

TAGS_BY_VALUE_TYPE_SQL = f"""
WITH e AS (
  SELECT id, lower(tag_code) AS column_name,
         CASE tag_value_type WHEN '1' THEN 'long' WHEN '2' THEN 'decimal'
              WHEN '3' THEN 'string' WHEN '4' THEN 'date' END AS index_table
  FROM tag_info WHERE {_ENABLED_SQL})
SELECT id, column_name, index_table,
       CAST(row_number() OVER (PARTITION BY index_table ORDER BY id) AS INTEGER) AS position
FROM e
"""

CATALOG_VALIDATION_REPORT_SQL = """
SELECT DISTINCT kind, subject FROM (
  SELECT 'unknown_task' AS kind, id AS subject FROM tag_info
  WHERE tag_task_id IS NOT NULL AND tag_task_id NOT IN (SELECT id FROM task_info)
  UNION ALL
  SELECT 'shared_task', a.id FROM tag_info a
  WHERE EXISTS (SELECT 1 FROM tag_info b WHERE b.tag_task_id = a.tag_task_id AND b.id < a.id)
  UNION ALL
  SELECT 'bad_type', id FROM tag_info
  WHERE tag_task_id IS NOT NULL AND coalesce(tag_value_type NOT IN ('1', '2', '3', '4'), true)
  UNION ALL
  SELECT 'bad_code', id FROM tag_info
  WHERE tag_task_id IS NOT NULL AND NOT regexp_full_match(tag_code, '[A-Za-z0-9_]+')
  UNION ALL
  SELECT 'unused_task', id FROM task_info
  WHERE id NOT IN (SELECT tag_task_id FROM tag_info WHERE tag_task_id IS NOT NULL)
  UNION ALL
  SELECT 'missing_label', id FROM task_tag_rule
  WHERE sub_tag_id IS NULL OR sub_tag_id NOT IN (SELECT id FROM tag_info)
  UNION ALL
  SELECT 'null_key', id FROM task_tag_rule WHERE query_value IS NULL
  UNION ALL
  SELECT 'duplicate_key', a.id FROM task_tag_rule a
  WHERE EXISTS (SELECT 1 FROM task_tag_rule b WHERE b.task_id = a.task_id
                AND b.query_value = a.query_value AND b.id < a.id)
  UNION ALL
  SELECT 'orphan_parent', id FROM tag_info
  WHERE parent_tag_id IS NOT NULL AND parent_tag_id NOT IN (SELECT id FROM tag_info))
"""

LOAD_TAG_CATALOG_SQL = """
WITH t AS (
  SELECT g.*, k.task_status, k.task_sql, k.id AS found,
         min(g.id) OVER (PARTITION BY g.tag_task_id) AS first_id
  FROM tag_info g LEFT JOIN task_info k ON k.id = g.tag_task_id
  WHERE g.tag_task_id IS NOT NULL),
rules AS (
  SELECT r.task_id, count(*) AS n FROM task_tag_rule r JOIN tag_info l ON l.id = r.sub_tag_id
  WHERE r.query_value IS NOT NULL GROUP BY 1),
p AS (
  SELECT t.*, coalesce(rules.n, 0) AS rule_count,
    CASE WHEN found IS NULL THEN 'unknown_task'
         WHEN id > first_id THEN 'shared_task'
         WHEN coalesce(tag_value_type NOT IN ('1', '2', '3', '4'), true) THEN 'bad_type'
         WHEN NOT regexp_full_match(tag_code, '[A-Za-z0-9_]+') THEN 'bad_code'
         WHEN task_sql IS NULL OR trim(task_sql) = '' THEN 'no_query' END AS problem
  FROM t LEFT JOIN rules ON rules.task_id = t.tag_task_id)
SELECT id AS tag_id, lower(tag_code) AS table_name, tag_task_id AS task_id, task_status,
       tag_value_type, CAST(rule_count AS BIGINT) AS rule_count,
       coalesce(problem IS NULL AND task_status = '1', false) AS enabled, problem
FROM p
"""

TAG_TREE_PATHS_SQL = """
WITH RECURSIVE walk(id, cur, parent, names, seen, steps) AS (
  SELECT id, id, parent_tag_id, [tag_name], [id], 1 FROM tag_info
  UNION ALL
  SELECT w.id, t.id, t.parent_tag_id, list_prepend(t.tag_name, w.names),
         list_append(w.seen, t.id), w.steps + 1
  FROM walk w JOIN tag_info t ON t.id = w.parent
  WHERE NOT list_contains(w.seen, t.id)),
top AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY steps DESC) AS rk FROM walk)
SELECT id, CASE WHEN parent IS NULL THEN cur END AS root_id, CAST(steps AS INTEGER) AS depth,
       array_to_string(names, ' / ') AS path
FROM top WHERE rk = 1
"""

TAG_SUBTREE_COUNTS_SQL = f"""
WITH RECURSIVE walk(id, cur, parent, seen, steps) AS (
  SELECT id, id, parent_tag_id, [id], 1 FROM tag_info
  UNION ALL
  SELECT w.id, t.id, t.parent_tag_id, list_append(w.seen, t.id), w.steps + 1
  FROM walk w JOIN tag_info t ON t.id = w.parent
  WHERE NOT list_contains(w.seen, t.id)),
below AS (
  SELECT w.cur AS node, d.tag_level, d.id IN (SELECT id FROM tag_info WHERE {_ENABLED_SQL}) AS on
  FROM walk w JOIN tag_info d ON d.id = w.id WHERE w.steps > 1)
SELECT n.id,
       count(*) FILTER (WHERE b.tag_level = 3)::BIGINT AS computed_tags,
       count(*) FILTER (WHERE b.tag_level = 3 AND b.on)::BIGINT AS enabled_tags,
       count(*) FILTER (WHERE b.tag_level = 4)::BIGINT AS labels
FROM tag_info n LEFT JOIN below b ON b.node = n.id
WHERE n.id IN (SELECT parent_tag_id FROM tag_info WHERE parent_tag_id IS NOT NULL)
GROUP BY n.id
"""
