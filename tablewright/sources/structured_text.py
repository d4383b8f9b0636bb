"""YAML and XML documents held in string columns, parsed in Arrow batches.

Spark has no YAML reader, and its XPath functions fail the whole query on one
malformed document, so these two formats are parsed by vectorised pandas UDFs:
each task receives an Arrow batch of documents and returns typed columns, and
everything after parsing (exploding, joining, ranking) is plain DataFrame work.
The parsers are the standard safe ones (PyYAML's safe loader, the standard
library's XML parser); nothing here reimplements a grammar.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXEC_TYPE = "struct<ok:boolean,entries:array<struct<port:int,type:string>>>"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _as_port(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if _INT_MIN <= v <= _INT_MAX else None
    if isinstance(v, str) and v.strip().lstrip("-").isdigit():
        return _as_port(int(v.strip()))
    return None


def _exec_entries(body):
    import yaml

    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)
    if body is None:
        return {"ok": False, "entries": None}
    try:
        doc = yaml.load(body, Loader=loader)
    except (yaml.YAMLError, ValueError):  # ValueError: a date that does not exist
        return {"ok": False, "entries": None}
    items = doc.get("exec") if isinstance(doc, dict) else None
    if not isinstance(items, list):
        return {"ok": True, "entries": []}
    entries = []
    for item in items:
        if isinstance(item, dict):
            t = item.get("type")
            entries.append({"port": _as_port(item.get("port")), "type": None if t is None else str(t)})
        else:
            entries.append({"port": None, "type": None})
    return {"ok": True, "entries": entries}


def _parse_manifests(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_exec_entries(b) for b in bodies], columns=["ok", "entries"])


def manifest_exec(body: Column) -> Column:
    """Parse YAML manifests: ``ok`` (parsed at all) and the ``exec`` list as (port, type) entries."""
    return F.pandas_udf(_parse_manifests, EXEC_TYPE)(body)


def _first(root, name):
    for el in root.iter(name):
        if el is not root:
            return el
    return None


def _first_dotted(root):
    for el in root.iter():
        if el is not root and "." in el.tag:
            return el
    return None


def _first_at(node, step):
    return _first_dotted(node) if step == "*.*" else _first(node, step)


def _walk(root, steps):
    node = root
    for step in steps:
        node = _first_at(node, step)
        if node is None:
            return None
    return (node.text or "").strip()


def _field_rows(xmls, paths):
    out = []
    for x in xmls:
        root = None
        if x is not None:
            try:
                root = ET.fromstring(x.encode("utf-8") if isinstance(x, str) else x)
            except ET.ParseError:
                root = None
        row = {"malformed": x is None or root is None}
        for name, steps in paths:
            row[name] = None if root is None else _walk(root, steps)
        out.append(row)
    return pd.DataFrame(out, columns=["malformed", *[n for n, _ in paths]])


def xml_fields(xml: Column, paths: Sequence[tuple[str, Sequence[str]]]) -> Column:
    """Struct of ``malformed`` and one string per (name, path) from XML text.

    A path is a list of steps; each step takes the first descendant element
    of that name, and the step ``*.*`` the first descendant whose name contains
    a dot.  The value is the last element's text, trimmed; NULL when a step
    finds nothing or the document is not well-formed.
    """
    paths = [(n, list(s)) for n, s in paths]
    schema = "struct<malformed:boolean," + ",".join(f"{n}:string" for n, _ in paths) + ">"

    @F.pandas_udf(schema)
    def extract(xmls: pd.Series) -> pd.DataFrame:
        return _field_rows(xmls, paths)

    return extract(xml)


def _edit(root: ET.Element, path: str, value: str | None) -> bool:
    """Apply one edit of :func:`patch_documents`; whether it changed the document."""
    parent = node = root
    for step in path.split("/"):
        parent, node = node, _first_at(node, step)
        if node is None:
            return False
    if value:
        if not node.text:
            return False
        node.text = value
        return True
    siblings = list(parent)
    if node not in siblings:
        return False
    at = siblings.index(node)
    if node.tail:  # text after the node stays where it is
        if at:
            siblings[at - 1].tail = (siblings[at - 1].tail or "") + node.tail
        else:
            parent.text = (parent.text or "") + node.tail
    parent.remove(node)
    ET.SubElement(parent, node.tag)
    return True


def patch_documents(docs: DataFrame, edits: DataFrame, key: str, xml_col: str) -> DataFrame:
    """Apply a table of edits to many XML documents, each document its own ones, in order.

    ``edits`` has ``key``, ``seq`` (the order), ``path`` and ``value``.  A path names an
    element by steps separated by ``/`` as in :func:`xml_fields`.  A value replaces the text at the
    element's beginning.  An empty or NULL value removes the element and appends an empty
    one to its parent, provided that the last step leads to a direct child.  Edits whose path leads
    nowhere, and values for elements without text, change nothing.

    Returns ``docs`` with ``xml_col`` replaced (NULL when not well-formed, and as it was
    without edits) and ``applied``, the number of edits that changed something.
    """

    @F.pandas_udf("struct<xml:string,applied:int>")
    def apply(xmls: pd.Series, scripts: pd.Series) -> pd.DataFrame:
        out = []
        for xml, script in zip(xmls, scripts):
            try:
                root = ET.fromstring(xml.encode("utf-8"))
            except (ET.ParseError, AttributeError):
                out.append((None, 0))
                continue
            done = 0 if script is None else sum(_edit(root, e["path"], e["value"]) for e in script)
            out.append((ET.tostring(root, encoding="unicode") if done else xml, done))
        return pd.DataFrame(out, columns=["xml", "applied"])

    steps = F.array_sort(F.collect_list(F.struct("seq", "path", "value")))
    scripts = edits.groupBy(F.col(key).alias("_edited")).agg(steps.alias("_script"))
    patched = docs.join(scripts, F.col(key) == F.col("_edited"), "left").withColumn("_patched", apply(F.col(xml_col), F.col("_script")))
    kept = [F.col("_patched.xml").alias(c) if c == xml_col else F.col(c) for c in docs.columns]
    return patched.select(*kept, F.col("_patched.applied").alias("applied"))
