"""Registry of reports that can be run against a warehouse by name."""

import inspect

from pyspark.sql import DataFrame

from cardscreen.analytics import (
    cards,
    clipping,
    data_quality,
    networks,
    places,
    point_in_time,
    rule_studies,
    sketches,
    terminals,
    velocity,
    verdict_audits,
)
from cardscreen.config import DEFAULT_RULES, Rules
from cardscreen.learning import anomalies, spending
from cardscreen.schemas import PAYMENTS_SCHEMA
from cardscreen.storage.warehouse import Warehouse

REPORTS = {
    analysis.__name__: analysis
    for analysis in [
        anomalies.anomaly_scores,
        cards.distance_from_home,
        cards.dormant_reactivations,
        cards.duplicate_charges,
        cards.fraud_episodes,
        cards.travel_legs,
        clipping.clipped_limits,
        data_quality.amount_drift,
        data_quality.ledger_integrity_audit,
        data_quality.profile_conflicts,
        networks.fraud_rings,
        networks.linked_accounts,
        networks.risk_propagation,
        places.fraud_by_place,
        places.fraud_hotspots,
        places.neighbourhood_fraud_rate,
        point_in_time.point_in_time_profiles,
        rule_studies.backtest_rules,
        rule_studies.score_threshold_curve,
        sketches.active_cards,
        sketches.amount_quantiles,
        spending.card_segments,
        spending.spending_limits,
        terminals.common_points_of_purchase,
        terminals.location_history,
        terminals.risk_ranking,
        terminals.similar_terminals,
        velocity.card_velocity,
        verdict_audits.locked_out_cards,
        verdict_audits.member_exposure,
        verdict_audits.repeated_message_verdicts,
        verdict_audits.rule_precision,
        verdict_audits.stale_limits,
        verdict_audits.stuck_positions,
        verdict_audits.unknown_postcode_exposure,
    ]
}


def run_report(
    name: str, warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run a report on the warehouse's current tables, resolving its inputs by parameter name."""
    loaders = {
        "ledger": warehouse.whole_ledger,
        "profiles": warehouse.profiles,
        "verdicts": warehouse.verdicts,
        "payments": lambda: warehouse.verdicts().select(*PAYMENTS_SCHEMA.names),
        "members": warehouse.members.read,
        "scores": warehouse.scores.read,
        "postcodes": warehouse.postcodes.read,
        "staged": warehouse.staged_history.read,
        "rules": lambda: rules,
    }
    analysis = REPORTS[name]
    params = inspect.signature(analysis).parameters
    return analysis(
        **{param: load() for param, load in loaders.items() if param in params}
    )
