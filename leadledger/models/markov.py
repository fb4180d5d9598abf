"""Multi-touch attribution using the removal effects of a first-order Markov chain."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
)

from leadledger.config import DEFAULT_SETTINGS, Settings
from leadledger.functions.marketing import channel_of
from leadledger.functions.numbers import or_zero, ratio, sum_columns
from leadledger.functions.text import is_non_empty
from leadledger.models.matrices import dot, with_inverse
from leadledger.operators.contacts import CONTACT_KEY
from leadledger.operators.ordering import with_previous_value


def compute_channel_credit(
    leads: DataFrame, matches: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each tenant's conversions to channels in proportion to their removal effects.

    A journey is one contact's leads in time order. It converts if any of them matches a patient.

    Let M be the diagonal matrix of channel visits minus the matrix of transition counts, and let w
    count the converted journeys ending in each channel. Then x = M^-1 w is the conversion
    probability from each channel, and 1 / M^-1[c, c] is the expected number of journeys that reach
    channel c. Their product, divided by total conversions, is the share of conversions that pass
    through c, i.e. its removal effect. One small matrix inversion per tenant therefore replaces a
    linear solve per removed channel.
    """
    channels = settings.reachable_channels
    states = range(len(channels))

    def build_matrix_entry(i: int, j: int) -> Column:
        transitions = col(f"steps_{i}_{j}")
        # An unvisited channel gets an identity row, which keeps the matrix invertible.
        return greatest(f"visits_{i}", lit(1)) - transitions if i == j else -transitions

    matrix = [[build_matrix_entry(i, j) for j in states] for i in states]
    chains, inverse = with_inverse(_count_transitions(leads, matches, settings), matrix)
    conversions = [col(f"wins_{i}") for i in states]
    removal_effects = [
        struct(
            lit(channels[i]).alias("channel"),
            col(f"journeys_{i}").alias("journeys"),
            or_zero(ratio(dot(inverse[i], conversions) / inverse[i][i], "won")).alias(
                "removal_effect"
            ),
        )
        for i in states
    ]
    share = ratio(
        "removal_effect", F.sum("removal_effect").over(Window.partitionBy("tenant_id"))
    )
    return (
        chains.select("tenant_id", "won", inline(array(*removal_effects)))
        .where(col("journeys") > 0)
        .withColumn("credited_patients", or_zero(col("won") * share))
        .drop("won")
    )


def _count_transitions(
    leads: DataFrame, matches: DataFrame, settings: Settings
) -> DataFrame:
    """Count `visits`, `steps`, `journeys` and `wins` by channel index, plus `won`, per tenant.

    Journeys are aggregated into counts and never collected into arrays, so even a very long journey
    is distributed across tasks.
    """
    channels = list(settings.reachable_channels)
    states = range(len(channels))
    state = array_position(lit(channels), channel_of("channel_group", settings)) - 1
    touchpoints = leads.where(is_non_empty("email_key")).select(
        *CONTACT_KEY,
        unix_micros("captured_at").alias("instant"),
        col("lead_id").alias("tiebreak"),
        state.alias("value"),
    )
    is_previous, is_current = (
        [col(name) == i for i in states] for name in ("previous", "value")
    )
    count_conditions = {f"visits_{i}": is_current[i] for i in states}
    count_conditions |= {
        f"steps_{i}_{j}": is_previous[i] & is_current[j]
        for i, j in product(states, repeat=2)
    }
    journeys = (
        with_previous_value(touchpoints.distinct(), CONTACT_KEY)
        .groupBy(*CONTACT_KEY)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )

    def is_final_state(i: int) -> Column:
        """Check whether a journey ends in channel `i`, i.e. visits exceed outgoing transitions."""
        return col(f"visits_{i}") > sum(col(f"steps_{i}_{j}") for j in states)

    converted_contacts = matches.where(is_non_empty("email_key")).select(
        *CONTACT_KEY, lit(True).alias("won")
    )
    return (
        journeys.join(converted_contacts.distinct(), list(CONTACT_KEY), "left")
        .groupBy("tenant_id")
        .agg(
            count("won").alias("won"),
            *sum_columns(*count_conditions),
            *[count_if(col(f"visits_{i}") > 0).alias(f"journeys_{i}") for i in states],
            *[
                count_if(col("won") & is_final_state(i)).alias(f"wins_{i}")
                for i in states
            ],
        )
    )
