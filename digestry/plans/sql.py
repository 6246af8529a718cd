"""SQL fragments for the DuckDB reference queries kept beside each query.

The reference queries state what a query returns in plain SQL over the input
tables (registered as views under their table names); tests compare them with
the Spark plans. These helpers spell the shared rules once.
"""

from __future__ import annotations

# Same code points as digestry.functions.text.WHITESPACE_CLASS (RE2 syntax).
WS = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def trim(x: str) -> str:
    """Unicode white-space trim."""
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm(x: str) -> str:
    """Lookup key: upper-case of the trimmed text."""
    return f"upper({trim(x)})"


def round1(x: str) -> str:
    """Python-style round(x, 1) on the exact binary value."""
    return f"CAST(printf('%.1f', {x}) AS DOUBLE)"


ITEMS = f"""
  SELECT * FROM request_lines
  WHERE status IN ('On order', 'Received')
    AND requester IS NOT NULL AND {trim('requester')} <> ''
"""

MAPPING = f"""
  SELECT {norm('username')} AS user_key,
         arg_max({trim('email')}, pos) AS email,
         min(pos) AS pos
  FROM user_map
  WHERE username IS NOT NULL AND email IS NOT NULL AND contains(email, '@')
    AND {trim('username')} <> '' AND upper(username) <> 'ENG'
  GROUP BY 1
"""

# Full resolution cascade over every distinct non-null requester spelling:
# (name, method, email, matched_key).
CASCADE = f"""
  WITH names AS (
    SELECT DISTINCT requester AS name FROM request_lines WHERE requester IS NOT NULL
  ), mapping AS ({MAPPING}),
  looked AS (
    SELECT name, {norm('name')} AS nkey FROM names
    WHERE {trim('name')} <> '' AND NOT (contains(name, '@') AND contains(name, '.'))
  ),
  exact AS (
    SELECT l.name, m.user_key, m.email FROM looked l JOIN mapping m ON m.user_key = l.nkey
  ),
  partial AS (
    SELECT l.name, arg_min(m.user_key, m.pos) AS user_key, arg_min(m.email, m.pos) AS email,
           min(m.pos) AS pos, count(*) AS candidates
    FROM looked l JOIN mapping m
      ON l.nkey <> '' AND (contains(m.user_key, l.nkey) OR contains(l.nkey, m.user_key))
    WHERE l.name NOT IN (SELECT name FROM exact)
    GROUP BY l.name
  ),
  dir AS (
    SELECT l.name, arg_min_null(d.smtp, d.pos) AS email, min(d.pos) AS pos
    FROM looked l JOIN directory_entries d ON contains(lower(d.display_name), lower(l.name))
    WHERE l.name NOT IN (SELECT name FROM exact) AND l.name NOT IN (SELECT name FROM partial)
    GROUP BY l.name
  )
  SELECT n.name,
         CASE WHEN {trim('n.name')} = '' THEN 'unresolved'
              WHEN contains(n.name, '@') AND contains(n.name, '.') THEN 'passthrough'
              WHEN e.name IS NOT NULL THEN 'exact'
              WHEN p.name IS NOT NULL THEN 'partial'
              WHEN d.email IS NOT NULL THEN 'directory'
              ELSE 'unresolved' END AS method,
         CASE WHEN {trim('n.name')} = '' THEN NULL
              WHEN contains(n.name, '@') AND contains(n.name, '.') THEN n.name
              WHEN e.name IS NOT NULL THEN e.email
              WHEN p.name IS NOT NULL THEN p.email
              ELSE d.email END AS email,
         CASE WHEN {trim('n.name')} = '' OR (contains(n.name, '@') AND contains(n.name, '.')) THEN NULL
              WHEN e.name IS NOT NULL THEN e.user_key
              WHEN p.name IS NOT NULL THEN p.user_key END AS matched_key
  FROM names n
  LEFT JOIN exact e USING (name) LEFT JOIN partial p USING (name) LEFT JOIN dir d USING (name)
"""
