"""DuckDB reference queries for the co-author graph."""

_MEMBERS_CTE = """members AS (
    SELECT DISTINCT paper_id, {'author': author, 'affiliation': affiliation} AS person FROM author_entries
    WHERE author != '' AND affiliation != '')"""

COAUTHOR_EDGES = f"""
WITH {_MEMBERS_CTE}
SELECT a.person.author AS author_a, a.person.affiliation AS affiliation_a, b.person.author AS author_b,
    b.person.affiliation AS affiliation_b, count(*) AS weight
FROM members a JOIN members b ON a.paper_id = b.paper_id AND a.person < b.person GROUP BY ALL
"""

# Enumerates reachability with a recursive CTE, so it is only suitable for small tables.
COAUTHOR_COMPONENTS = f"""
WITH RECURSIVE {_MEMBERS_CTE},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY person) AS id FROM members),
persons AS (SELECT DISTINCT id, person FROM numbered),
links AS (SELECT DISTINCT a.id, b.id AS other FROM numbered a JOIN numbered b USING (paper_id)),
reached(id, root) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION SELECT other, root FROM reached JOIN links USING (id) WHERE root < other),
rooted AS (SELECT id, min(root) AS root FROM reached GROUP BY id)
SELECT p.person.author, p.person.affiliation, r.person.author AS root_author, r.person.affiliation AS root_affiliation,
    count(*) OVER (PARTITION BY root) AS members
FROM rooted JOIN persons p USING (id) JOIN persons r ON r.id = root
"""
