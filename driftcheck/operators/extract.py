"""Action references declared in workflow YAML.

This is the only stage that runs Python on executors: a real YAML parser
decides which references exist, because a text search alone would also report
references in comments and scripts.  It runs through ``mapInArrow`` so files
travel in Arrow batches, and it never raises on a bad file.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftcheck import schemas

# The batch function below runs in Python workers.  It is shipped by value, so
# executors need PyYAML and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File-level reasons a YAML file yields no references, and the row-level error
# of a reference whose "uses" is not a string.
INVALID_YAML = "invalid_yaml"
NOT_MAPPING = "not_mapping"
NO_JOBS = "no_jobs"
NON_STRING_USES = "non_string_uses"
FILE_STATUSES = (INVALID_YAML, NOT_MAPPING, NO_JOBS)

# What a row of parse_documents tells about.
FILE, REFERENCE, STEP, ECOSYSTEM = "file", "reference", "step", "ecosystem"

_OUT_SCHEMA = pa.schema(
    [
        ("repo_full_name", pa.string()),
        ("path", pa.string()),
        ("job_id", pa.string()),
        ("step_index", pa.int32()),
        ("action_raw", pa.string()),
        ("error", pa.string()),
    ]
)
_DOCUMENT_SCHEMA = pa.schema([(name, pa.string()) for name in ("repo_full_name", "path", "kind", "value", "error")])


# Deeper nesting than any workflow has.  A loader recurses once per level, and
# the C one takes its whole process down when the stack ends.
MAX_DEPTH = 100
# Entries that all merge keys ("<<") of one document may copy together; without
# a bound a short text can ask for more than any memory holds.
MAX_MERGED = 100_000
_LOADERS: dict = {}
STR = "tag:yaml.org,2002:str"
# Tags of the other scalars that stand for one value.
SCALAR_TAGS = frozenset(f"tag:yaml.org,2002:{name}" for name in ("null", "bool", "int", "float", "timestamp", "binary"))
_LINES = re.compile(r"[^\n\r\x85\u2028\u2029]+")


def _too_deep(text: str, loader) -> bool:
    """Whether a document nests deeper than MAX_DEPTH, found without recursion.

    A level needs an opening bracket, or an own indicator (dash, question mark
    or colon) behind those of the levels around it: on the same line, or below
    them with a blank for each.  Only a text with many of them is read as a
    stream of events.
    """
    import yaml

    most = (MAX_DEPTH - text.count("[") - text.count("{")) // 2
    long = (line for line in _LINES.findall(text) if len(line) > most)
    if most >= 0 and all(len(line) - len(line.lstrip()) + line.count("-") + line.count("?") + line.count(":") <= most for line in long):
        return False
    depth = 0
    for event in yaml.parse(text, Loader=loader):
        depth += isinstance(event, yaml.CollectionStartEvent) - isinstance(event, yaml.CollectionEndEvent)
        if depth > MAX_DEPTH:
            return True
    return False


def _merging_once(loader):
    """``loader`` with merge keys that copy each key of a mapping once, however often it is merged."""
    import yaml

    scalar = yaml.ScalarNode

    class Merging(loader):
        merged = 0

        def construct_document(self, node):
            try:
                return self.plain(node, {})
            except NotImplementedError:
                return super().construct_document(node)

        def plain(self, node, made):
            """The value of a node of plain mappings, lists and scalars; merge keys and others are left to the general constructor.

            ``made`` holds the collections built so far by node: an alias is the node it stands for.
            """
            tag, kind = node.tag, type(node)
            if kind is scalar:
                if tag == STR:
                    return node.value
                if tag in SCALAR_TAGS:
                    return self.construct_object(node)
            elif node in made:
                return made[node]
            elif kind is yaml.MappingNode and tag == "tag:yaml.org,2002:map":
                value = made[node] = {}
                for key, item in node.value:
                    name = key.value if key.tag == STR and type(key) is scalar else self.plain(key, made)
                    value[name] = item.value if item.tag == STR and type(item) is scalar else self.plain(item, made)
                return value
            elif kind is yaml.SequenceNode and tag == "tag:yaml.org,2002:seq":
                value = made[node] = []
                value += [self.plain(item, made) for item in node.value]
                return value
            raise NotImplementedError(tag)

        def construct_object(self, node, deep=False):
            # Most nodes are plain strings, which stand for themselves.
            if node.tag == STR and isinstance(node, yaml.ScalarNode):
                return node.value
            return super().construct_object(node, deep)

        def flatten_mapping(self, node):
            if not any(key.tag == "tag:yaml.org,2002:merge" for key, _ in node.value):
                for key, _ in node.value:
                    if key.tag == "tag:yaml.org,2002:value":
                        key.tag = "tag:yaml.org,2002:str"
                return
            own, sources = [], []
            for key, value in node.value:
                if key.tag != "tag:yaml.org,2002:merge":
                    own.append((key, value))
                elif isinstance(value, yaml.SequenceNode):
                    # The first mapping of a list wins, so it is copied last.
                    sources += reversed(list({id(v): v for v in value.value}.values()))
                else:
                    sources.append(value)
            node.value = own
            entries = {}
            for source in sources:
                if not isinstance(source, yaml.MappingNode):
                    raise yaml.constructor.ConstructorError(None, None, "only mappings can be merged", source.start_mark)
                self.flatten_mapping(source)
                self.merged += len(source.value)
                if self.merged > MAX_MERGED:
                    raise ValueError(f"merge keys copy more than {MAX_MERGED} entries")
                for key, value in source.value:
                    entries[(key.tag, key.value) if isinstance(key, yaml.ScalarNode) else id(key)] = (key, value)
            node.value = [*entries.values(), *own]
            self.flatten_mapping(node)

    return Merging


def _load(text: str, fast: bool):
    import yaml

    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader) if fast else yaml.SafeLoader
    if _too_deep(text, loader):
        raise ValueError(f"nested deeper than {MAX_DEPTH} levels")
    if loader not in _LOADERS:
        _LOADERS[loader] = _merging_once(loader)
    return yaml.load(text, Loader=_LOADERS[loader])


def _is_unicode(rows: list[tuple]) -> bool:
    """False when a string holds a lone surrogate (from an escape), which no column can store."""
    try:
        "".join(value for row in rows for value in row if isinstance(value, str)).encode()
    except UnicodeEncodeError:
        return False
    return True


def references_of(text: str, fast: bool = False) -> list[tuple]:
    """The rows of one workflow text, see ``workflow_rows``; ``invalid_yaml`` if it cannot be loaded or stored."""
    try:
        rows = workflow_rows(_load(text, fast))
    except Exception:
        return [(None, None, None, INVALID_YAML)]
    return rows if _is_unicode(rows) else [(None, None, None, INVALID_YAML)]


def workflow_rows(doc: object) -> list[tuple]:
    """(job_id, step_index, action_raw, error) rows of one loaded workflow.

    A file counts when it parses as YAML 1.1 with the standard tags to a
    mapping whose "jobs" value is a mapping.  Each job that is a mapping gives
    its own "uses" first (step_index None), then one row per step that is a
    mapping with "uses".  A non-string "uses" ends the file: rows before it
    stay and one ``non_string_uses`` error row is added.  A file that does not
    count gives a single row with its reason and no reference.
    """
    if not isinstance(doc, dict):
        return [(None, None, None, NOT_MAPPING)]
    jobs = doc.get("jobs")
    if not isinstance(jobs, dict):
        return [(None, None, None, NO_JOBS)]
    rows: list[tuple] = []
    for job_id, job in jobs.items():
        if not isinstance(job, dict):
            continue
        key = job_id if isinstance(job_id, str) else str(job_id)
        if "uses" in job:
            uses = job["uses"]
            if not isinstance(uses, str):
                rows.append((None, None, None, NON_STRING_USES))
                return rows
            rows.append((key, None, uses, None))
        steps = job.get("steps")
        if isinstance(steps, list):
            for index, step in enumerate(steps):
                if isinstance(step, dict) and "uses" in step:
                    uses = step["uses"]
                    if not isinstance(uses, str):
                        rows.append((None, None, None, NON_STRING_USES))
                        return rows
                    rows.append((key, index, uses, None))
    return rows


def _strings_in(items: object, key: str) -> list[str]:
    """The strings under ``key`` in the mappings of a list; none of anything else."""
    found = [item.get(key) for item in items if isinstance(item, dict)] if isinstance(items, list) else []
    return [value for value in found if isinstance(value, str)]


def document_rows(text: str, fast: bool = False) -> list[tuple]:
    """(kind, value, error) rows of one YAML file of any sort, from one pass of the parser.

    Every file gives one ``file`` row.  A workflow adds a ``reference`` row per
    action reference, a composite action (a mapping with a list at runs.steps)
    a ``step`` row per reference, and an update configuration one ``ecosystem``
    row per package ecosystem that it keeps up to date.  ``error`` says why a file is not a
    workflow, or that one of its references is no string and ended the reading.
    """
    if not any(part in text for part in ("uses", "package-ecosystem", "\\")):
        return [(FILE, None, None)]
    try:
        doc = _load(text, fast)
        found = workflow_rows(doc)
    except Exception:
        return [(FILE, None, INVALID_YAML)]
    rows = [(FILE, None, next((r[3] for r in found if r[3]), None))]
    rows += [(REFERENCE, raw, None) for _, _, raw, error in found if error is None]
    if isinstance(doc, dict):
        rows += [(ECOSYSTEM, value, None) for value in _strings_in(doc.get("updates"), "package-ecosystem")]
        if rows[0][2] == NO_JOBS and isinstance(doc.get("runs"), dict):
            rows += [(STEP, value, None) for value in _strings_in(doc["runs"].get("steps"), "uses")]
    return rows if _is_unicode(rows) else [(FILE, None, INVALID_YAML)]


# Output rows per Arrow batch sent back from the YAML stage; bounds the
# memory a task holds however many references its files have.
OUTPUT_BATCH_ROWS = 65536


def _over_files(rows_of: Callable[[str], list[tuple]], schema: pa.Schema):
    """A mapInArrow function that puts each file's key before every row that ``rows_of`` makes of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in batches:
            for repo, path, text in zip(*(batch.column(c).to_pylist() for c in ("repo_full_name", "path", "content"))):
                out += [(repo, path, *row) for row in rows_of(text)]
                while len(out) >= OUTPUT_BATCH_ROWS:
                    yield _batch_of(out[:OUTPUT_BATCH_ROWS], schema)
                    del out[:OUTPUT_BATCH_ROWS]
        if out:
            yield _batch_of(out, schema)

    return run


def _batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def parse_workflows(corpus: DataFrame, fast: bool = False) -> DataFrame:
    """Run the YAML stage once over the corpus (repo_full_name, path, content).

    Returns references, non-string error rows and one status row per file
    that does not count (error in invalid_yaml, not_mapping, no_jobs).
    ``fast`` uses libyaml's loader where it is installed.
    """
    inputs = corpus.select("repo_full_name", "path", "content")
    return inputs.mapInArrow(_over_files(lambda text: references_of(text, fast), _OUT_SCHEMA), schemas.REFERENCES)


def parse_documents(corpus: DataFrame, fast: bool = False) -> DataFrame:
    """One pass over YAML files of any sort: repo_full_name, path, kind, value and error, see ``document_rows``."""
    inputs = corpus.select("repo_full_name", "path", "content")
    return inputs.mapInArrow(_over_files(lambda text: document_rows(text, fast), _DOCUMENT_SCHEMA), schemas.DOCUMENTS)


def extract_references(corpus: DataFrame, fast: bool = False) -> DataFrame:
    """Every job-level and step-level reference of the corpus, plus error rows.

    Columns: repo_full_name, path, job_id, step_index, action_raw, error.
    ``error`` is ``non_string_uses`` on the row that ends a file early and null
    on references.
    """
    parsed = parse_workflows(corpus.where(may_reference(F.col("content"))), fast)
    return parsed.where(F.col("error").isNull() | (F.col("error") == NON_STRING_USES))


def may_reference(text):
    """False only for texts that cannot hold a "uses" key: no "uses" and no backslash.

    A key reads "uses" only if those letters are in the text, or if a
    double-quoted scalar spells them with escapes, which need a backslash.
    Aliases and merge keys point at text of the same document.  Such files are
    skipped before the Python stage.
    """
    return text.contains("uses") | text.contains("\\")


def file_parse_errors(parsed: DataFrame) -> DataFrame:
    """Per file, the first YAML reason it yields nothing or stops early.

    ``parsed`` is the output of parse_workflows.  Columns: repo_full_name,
    path, reason.
    """
    errors = parsed.where(F.col("error").isNotNull())
    return errors.groupBy("repo_full_name", "path").agg(F.min("error").alias("reason"))
