"""Operating-system and browser families of user agents, by ordered regex rules.

The rule table (kind, priority, pattern, family) is lookup data, a few dozen to a few thousand
rows that do not grow with traffic. It is compiled into one CASE chain per kind, in priority order,
so every pattern is a literal regex compiled once per task and the first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.functions.columns import UNKNOWN, hash_key

KINDS = ("os", "browser")


def load_rules(rules: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Ordered (pattern, family) lists per kind. Rows equal in kind and priority are copies."""
    rows = rules.select("kind", "priority", "pattern", "family").distinct().collect()
    out: dict[str, list[tuple[str, str]]] = {k: [] for k in KINDS}
    for row in sorted(rows, key=lambda r: (r["kind"], r["priority"], r["pattern"], r["family"])):
        if row["kind"] in out:
            out[row["kind"]].append((row["pattern"], row["family"]))
    return out


def family_column(agent: Column, ordered: list[tuple[str, str]]) -> Column:
    """The family of the first rule whose pattern is found in the agent, with fallbacks.

    'Unknown' when the agent is NULL or empty, no rule matches, or the family is empty or
    'other' in any case. Agents are not trimmed.
    """
    family = F.when(agent.isNull() | (agent == ""), F.lit(UNKNOWN))
    for pattern, name in ordered:
        family = family.when(agent.rlike(pattern), F.lit(UNKNOWN if (name or "").lower() in ("", "other") else name))
    return family.otherwise(F.lit(UNKNOWN))


def classify_agents(agents: DataFrame, rules: dict[str, list[tuple[str, str]]],
                    agent_col: str = "user_agent") -> DataFrame:
    """Adds os_name and browser_name to a DataFrame of agent texts."""
    agent = F.col(agent_col)
    return agents.withColumn("os_name", family_column(agent, rules["os"])) \
        .withColumn("browser_name", family_column(agent, rules["browser"]))


def agent_families(df: DataFrame, rules: dict[str, list[tuple[str, str]]],
                   agent_col: str = "user_agent") -> DataFrame:
    """One row per distinct non-NULL agent text with its os_name and browser_name."""
    distinct = df.select(agent_col).where(F.col(agent_col).isNotNull()).distinct()
    return classify_agents(distinct, rules, agent_col)


def with_agent_families(df: DataFrame, rules: dict[str, list[tuple[str, str]]],
                        agent_col: str = "user_agent") -> DataFrame:
    """Adds os_name, os_id, browser_name and browser_id to every row of ``df``.

    The compiled rule chain runs on each row: no extra pass over the events, no shuffle and no join,
    at the cost of a few regex searches per event, small next to decoding the event.
    """
    out = classify_agents(df, rules, agent_col)
    return out.withColumn("os_id", hash_key("os_name")).withColumn("browser_id", hash_key("browser_name"))
