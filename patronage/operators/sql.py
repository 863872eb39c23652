"""Ad-hoc SQL over the registered views, accepting read-only queries only, and a column profile
of a table for people (or tools) writing such SQL.

A submitted text is judged before anything runs:

- ``invalid``: some statement does not parse in Spark SQL's dialect;
- ``refused``: more than one statement, or a statement that is not a read-only query (DDL,
  DML such as ``WITH ... INSERT``, session commands, or reflective calls into the JVM);
- ``failed``: analysis or execution fails (a missing table or column, a runtime error);
- ``ok``: the query ran; its rows are counted.

Statements are parsed with the session's own SQL parser, so what is accepted is exactly what
the cluster would run. Comments, white space and one trailing semicolon are allowed. The only
text handling of our own is ``split_statements``, which finds top-level semicolons so that two
valid statements can be told from a syntax error. This is a guard against accidental writes,
not a sandbox: a query can still read any path Spark can.

Spark plans SQL on the driver, so the distinct texts (not the data) pass through it in blocks; each
accepted query then runs as an ordinary distributed job, and outcomes are joined back to the
requests by text, so a text submitted many times runs once and always gets the same outcome.
"""

from __future__ import annotations

import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.sources.store import materialize, shared_root

# Functions that call into the JVM by reflection and can have side effects.
REFLECTIVE_FUNCTIONS = ("reflect", "java_method", "try_reflect")
_REFLECTIVE = re.compile(r"'(?:" + "|".join(REFLECTIVE_FUNCTIONS) + r")\(", re.IGNORECASE)
# Requests judged at the same time; each accepted query is a distributed job of its own.
CONCURRENT_REQUESTS = 8
# Distinct texts brought to the driver at a time.
REQUESTS_PER_BLOCK = 1000
# Parsed plan nodes that write although they are not commands.
_WRITE_NODES = ("InsertIntoStatement",)


class RefusedStatement(Exception):
    """The text is not a single read-only query."""


class InvalidStatement(Exception):
    """The text does not parse as Spark SQL."""


def split_statements(text: str) -> list[str]:
    """Split SQL text on semicolons that are outside quotes, identifiers and comments.

    Pieces holding only white space and comments are dropped.
    """
    pieces, buf, i, n = [], [], 0, len(text)
    significant = False
    while i < n:
        ch = text[i]
        if ch in "'\"`":
            j = i + 1
            while j < n:
                if text[j] == "\\" and ch != "`":
                    j += 2
                    continue
                if text[j] == ch:
                    break
                j += 1
            buf.append(text[i : j + 1])
            significant = True
            i = j + 1
        elif text.startswith("--", i):
            j = text.find("\n", i)
            j = n if j < 0 else j
            buf.append(text[i:j])
            i = j
        elif text.startswith("/*", i):
            j = text.find("*/", i + 2)
            j = n if j < 0 else j + 2
            buf.append(text[i:j])
            i = j
        elif ch == ";":
            if significant:
                pieces.append("".join(buf))
            buf, significant = [], False
            i += 1
        else:
            buf.append(ch)
            significant = significant or not ch.isspace()
            i += 1
    if significant:
        pieces.append("".join(buf))
    return pieces


def _plan_nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))


def check_read_only(spark: SparkSession, text: str) -> str:
    """Return ``text`` if it is a single read-only query, else raise.

    Spark's parser judges the whole text first (it accepts comments and trailing semicolons).
    Only when that fails is the text split at its top-level semicolons, to tell several valid
    statements (``RefusedStatement``) from text that does not parse (``InvalidStatement``).
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    command = spark._jvm.java.lang.Class.forName("org.apache.spark.sql.catalyst.plans.logical.Command")

    def parse(stmt: str):
        try:
            return parser.parsePlan(stmt)
        except Exception as e:  # py4j surfaces Spark's ParseException
            raise InvalidStatement(str(e)) from e

    try:
        plan = parse(text)
    except InvalidStatement:
        statements = split_statements(text)
        if len(statements) < 2:
            raise
        for stmt in statements:
            parse(stmt)
        raise RefusedStatement(f"{len(statements)} statements; only one query is accepted") from None
    for node in _plan_nodes(plan):
        name = node.getClass().getSimpleName()
        if command.isInstance(node) or name in _WRITE_NODES:
            raise RefusedStatement(f"{name} is not a read-only query")
    if _REFLECTIVE.search(plan.treeString()):
        raise RefusedStatement("reflective function calls are not accepted")
    return text


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run a caller's query on the registered tables; raise if it is not a single read-only query."""
    stmt = check_read_only(spark, sql)
    return spark.sql(stmt, args) if args else spark.sql(stmt)


def judge(spark: SparkSession, text: str) -> tuple[str, int | None, str | None]:
    """Outcome of one text: (status, row_count, message).

    The query runs as submitted, every column evaluated, and its rows are counted on the way to
    a sink that discards them; messages are kept whole.
    """
    try:
        stmt = check_read_only(spark, text)
    except InvalidStatement as e:
        return "invalid", None, str(e)
    except RefusedStatement as e:
        return "refused", None, str(e)
    try:
        seen = Observation()
        result = spark.sql(stmt)
        # a sink takes no two columns of one name
        result = result.toDF(*[f"c{i}" for i in range(len(result.columns))]).observe(seen, F.count(F.lit(1)).alias("n"))
        result.write.format("noop").mode("overwrite").save()
        return "ok", seen.get["n"], None
    except Exception as e:  # whatever Spark or Python raises is the outcome of the request
        return "failed", None, str(e)


OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("sql_text", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("message", T.StringType()),
    ]
)


def fingerprint(df: DataFrame) -> tuple:
    """Something that changes if a table's rows change.

    For a table read from files, its files (a metadata lookup, whatever the data size); for
    anything else, the row count and an order-independent hash of every row.
    """
    files = df.inputFiles()
    if files:
        return tuple(sorted(files))
    row = df.select(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return (row["n"], row["h"])


def _outcomes(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """Judge all ``texts`` and store the outcomes, a block at a time: only a block is ever in memory.

    The texts of a block are judged from a few threads at once; Spark runs their jobs side by side.
    """
    path = f"{shared_root(spark)}/patronage/sql-outcomes-{uuid.uuid4().hex}"
    spark.createDataFrame([], OUTCOME_SCHEMA).write.parquet(path)
    rows = materialize(texts).toLocalIterator()
    with ThreadPoolExecutor(max_workers=CONCURRENT_REQUESTS) as pool:
        while block := [r["sql_text"] for r in islice(rows, REQUESTS_PER_BLOCK)]:
            judged = list(pool.map(lambda t: (t, *judge(spark, t)), block))
            spark.createDataFrame(judged, OUTCOME_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(path)


def answer_requests(spark: SparkSession, requests: DataFrame, views: dict[str, DataFrame]) -> DataFrame:
    """Register ``views`` and judge every request; returns request_id, status, row_count, message.

    Afterwards the views' rows and the session's table list must be as before, or it raises.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    before = {name: fingerprint(df) for name, df in views.items()}
    tables_before = sorted(t.name for t in spark.catalog.listTables())
    result = _outcomes(spark, requests.select("sql_text").distinct())
    after = {name: fingerprint(spark.table(name)) for name in views}
    if after != before or sorted(t.name for t in spark.catalog.listTables()) != tables_before:
        raise RuntimeError("a request changed a registered table")
    return requests.select("request_id", "sql_text").join(result, "sql_text", "left").select(
        "request_id", "status", "row_count", "message"
    )


def profile_table(df: DataFrame, dims: tuple[str, ...]) -> DataFrame:
    """One row per column: 1-based position, name, simple type name, and for each dimension the
    sorted distinct non-NULL values as text (dates as yyyy-MM-dd), uncapped; NULL otherwise.

    Values are gathered per dimension after a distinct, so each list holds one entry per value.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    values = None
    for d in dims:
        part = df.select(F.col(d).cast("string").alias("v")).where(F.col("v").isNotNull()).distinct().agg(
            F.array_sort(F.collect_list("v")).alias("values")
        ).select(F.lit(d).alias("column_name"), "values")
        values = part if values is None else values.unionByName(part)
    return meta.join(values, "column_name", "left").select("position", "column_name", "data_type", "values").orderBy("position")


def describe_columns(df: DataFrame, view: str, meanings: dict[str, str]) -> DataFrame:
    """One row per column of a view: position from 1, simple type name, meaning, and its NULLs.

    All columns are counted in one pass; an empty view has 0 NULLs everywhere.
    """
    nulls = df.agg(*[F.count_if(F.col(f.name).isNull()).alias(f.name) for f in df.schema.fields])
    rows = [
        F.struct(
            F.lit(view).alias("view_name"), F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(meanings[f.name]).alias("meaning"), F.col(f.name).alias("null_rows"),
        )
        for i, f in enumerate(df.schema.fields, 1)
    ]
    return nulls.select(F.inline(F.array(*rows)))
