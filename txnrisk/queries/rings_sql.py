"""DuckDB SQL equivalents of the fraud ring queries."""

from txnrisk.queries.inputs_sql import CLEAN, DECISIONS


def _build_edges_cte(name: str, links: str) -> str:
    return f"{name} AS MATERIALIZED (SELECT src, dst FROM {links} UNION SELECT dst, src FROM {links})"


def _build_components_cte(name: str, edges: str) -> str:
    return f"""
{name}_labels(vertex_id, component_id) USING KEY (vertex_id) AS (
    SELECT DISTINCT src, src FROM {edges}
    UNION ALL
    SELECT dst, min(offer.component_id)
    FROM {name}_labels offer JOIN {edges} ON src = offer.vertex_id
    JOIN recurring.{name}_labels held ON held.vertex_id = dst
    WHERE offer.component_id < held.component_id GROUP BY dst),
{name} AS (SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM {name}_labels)"""


def _build_hop_labels_cte(hop: int) -> str:
    return f"""
labels_{hop} AS MATERIALIZED (
    SELECT own.vertex_id, least(own.label, min(other.label)) AS label, min(other.label) < own.label AS changed
    FROM labels_{hop - 1} own JOIN edges ON src = own.vertex_id JOIN labels_{hop - 1} other ON other.vertex_id = dst
    GROUP BY own.vertex_id, own.label)"""


_LINKS = f"""
ends AS (
    SELECT delivery_day, 'card_' || card1 AS src, unnest(['addr_' || addr1, 'email_' || p_emaildomain]) AS dst
    FROM clean),
links AS (SELECT src, dst, min(delivery_day) AS first_day FROM ends WHERE dst IS NOT NULL GROUP BY ALL),
cards AS (SELECT DISTINCT card1, 'card_' || card1 AS vertex_id FROM clean),
{_build_edges_cte("edges", "links")}"""

_NON_HUB_EDGES = _build_edges_cte(
    "quiet_edges",
    "(SELECT * FROM links QUALIFY count(*) OVER (PARTITION BY dst) <= 20)",
)

CARD_GRAPH = f"""{_LINKS},
labels_0 AS (SELECT DISTINCT src AS vertex_id, src AS label, false AS changed FROM edges),
{",".join(_build_hop_labels_cte(hop) for hop in range(1, 13))},
vertices AS (
    SELECT vertex_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size FROM labels_12),
card_graph AS (SELECT card1, component_id, component_size FROM cards JOIN vertices USING (vertex_id)),
components AS (SELECT DISTINCT component_id, component_size FROM card_graph),
large AS (
    SELECT *, quantile_cont(component_size, 0.95) OVER () AS size_threshold FROM components
    QUALIFY component_size > size_threshold + 1e-9),
features AS (
    SELECT * REPLACE (coalesce(component_size, 1) AS component_size)
    FROM enriched LEFT JOIN card_graph USING (card1))"""

ENTITY_EDGES = f"WITH {CLEAN}, {_LINKS} SELECT * FROM edges"

CONVERGENCE_TRACE = f"WITH {CLEAN}, {CARD_GRAPH} " + " UNION ALL ".join(
    f"SELECT {hop} AS round_no, count(DISTINCT label) AS n_labels, count(*) FILTER (changed) AS n_changed "
    f"FROM labels_{hop}"
    for hop in range(13)
)

CARD_GRAPH_FEATURES = f"WITH {CLEAN}, {CARD_GRAPH} SELECT * FROM card_graph"

CONNECTED_COMPONENTS = f"WITH RECURSIVE {CLEAN}, {_LINKS}, {_build_components_cte('whole', 'edges')} SELECT * FROM whole"

COMPONENT_SIZES = f"""WITH {CLEAN}, {CARD_GRAPH}
SELECT component_size, count(DISTINCT component_id) AS n_components, count(card1) AS n_cards
FROM vertices LEFT JOIN cards USING (vertex_id) GROUP BY ALL"""

TOP_RINGS = f"""WITH {CLEAN}, {CARD_GRAPH}
SELECT (row_number() OVER (ORDER BY component_size DESC, component_id))::INTEGER AS ring_rank, *
FROM components QUALIFY ring_rank <= 20"""

LARGE_COMPONENTS = f"WITH {CLEAN}, {CARD_GRAPH} SELECT * FROM large"

RINGS_WITHOUT_HUBS = f"""WITH RECURSIVE {CLEAN}, {_LINKS}, {_NON_HUB_EDGES}, {_build_components_cte("rings", "quiet_edges")}
SELECT card1, component_id, coalesce(component_size, 1) AS component_size,
       count(*) OVER (PARTITION BY coalesce(component_id, vertex_id)) AS n_cards
FROM cards LEFT JOIN rings USING (vertex_id)"""

RING_PROFILES = f"""WITH {CLEAN}, {CARD_GRAPH},
make_up AS (
    SELECT component_id, component_size, count(*) FILTER (vertex_id ^@ 'card_') AS n_cards,
           count(*) FILTER (vertex_id ^@ 'addr_') AS n_addresses, count(*) FILTER (vertex_id ^@ 'email_') AS n_domains
    FROM vertices GROUP BY ALL),
spending AS (
    SELECT component_id, count(*) AS txn_count, sum(transaction_amt) AS total_amt,
           count(*) FILTER (is_fraud = 1) AS fraud_count, avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate
    FROM features GROUP BY ALL)
SELECT * FROM make_up JOIN spending USING (component_id) WHERE n_cards >= 2"""

UPDATED_COMPONENTS = f"""WITH RECURSIVE {CLEAN}, {_LINKS},
{_build_edges_cte("earlier_edges", "(SELECT * FROM links WHERE first_day <= 150)")},
{_build_components_cte("earlier", "earlier_edges")}, {_build_components_cte("whole", "edges")}
SELECT card1, earlier.component_id AS previous_id, earlier.component_size AS previous_size,
       whole.component_id, whole.component_size
FROM cards JOIN whole USING (vertex_id) LEFT JOIN earlier USING (vertex_id)"""

HOPS_TO_CONFIRMED_FRAUD = f"""WITH RECURSIVE {CLEAN}, {DECISIONS}, {_LINKS}, {_NON_HUB_EDGES},
walks(vertex_id, hops, nearest_card) AS (
    SELECT 'card_' || card1, 0, card1 FROM clean JOIN decisions USING (transaction_id) WHERE verdict = 1
    UNION
    SELECT dst, hops + 1, nearest_card FROM walks JOIN quiet_edges ON src = vertex_id WHERE hops < 12)
SELECT card1, hops, nearest_card FROM cards JOIN walks USING (vertex_id)
QUALIFY row_number() OVER (PARTITION BY card1 ORDER BY hops, nearest_card) = 1"""
