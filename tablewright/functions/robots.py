"""Crawl rules (robots.txt) as a column expression.

The rules file is configuration, small and fixed for a run, so it is parsed
once on the driver; the group for the crawler's agent is the first group
naming it (else the ``*`` group), and its rules become one ``CASE`` chain of
prefix tests on each URL's path and query: the first rule whose prefix
matches decides, and no match allows.  Checking a billion URLs is then a
projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_groups(text: str) -> list[tuple[list[str], list[tuple[bool, str]]]]:
    """Groups of (agents, rules) in file order; a rule is (allow, path prefix)."""
    groups: list[tuple[list[str], list[tuple[bool, str]]]] = []
    agents: list[str] = []
    rules: list[tuple[bool, str]] = []
    for raw in text.splitlines():
        line = raw.split("#", 1)[0].strip()
        if not line or ":" not in line:
            if not line and agents and rules:
                groups.append((agents, rules))
                agents, rules = [], []
            continue
        field, value = (part.strip() for part in line.split(":", 1))
        field = field.lower()
        if field == "user-agent":
            if rules:
                groups.append((agents, rules))
                agents, rules = [], []
            agents.append(value.lower())
        elif field in ("allow", "disallow") and agents:
            allow = field == "allow" or value == ""
            rules.append((allow, value))
    if agents:
        groups.append((agents, rules))
    return groups


def rules_for(groups, agent: str) -> list[tuple[bool, str]]:
    """Rules of the first group naming ``agent`` (by substring, as crawlers do), else of ``*``."""
    name = agent.split("/")[0].lower()
    for agents, rules in groups:
        if any(a != "*" and a in name for a in agents):
            return rules
    for agents, rules in groups:
        if "*" in agents:
            return rules
    return []


def url_target(url: Column) -> Column:
    """Path plus query of a URL, ``/`` when empty; the part crawl rules are matched against."""
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    return F.when(rest == "", F.lit("/")).when(rest.startswith("?"), F.concat(F.lit("/"), rest)).otherwise(rest)


def decide(url: Column, rules: list[tuple[bool, str]]) -> tuple[Column, Column]:
    """(allowed, matched rule) for each URL under ``rules``."""
    target = url_target(url)
    allowed = F.lit(True)
    matched = F.lit(None).cast("string")
    for allow, prefix in reversed(rules):
        hit = F.lit(True) if prefix in ("", "*") else target.startswith(prefix)
        allowed = F.when(hit, F.lit(allow)).otherwise(allowed)
        matched = F.when(hit, F.lit(("Allow: " if allow else "Disallow: ") + prefix)).otherwise(matched)
    return allowed, matched
