"""Event fields and table schemas.

Every event field is a nullable string, applied on read with a fixed
schema; nothing is ever inferred from the data.
"""

from __future__ import annotations

# The seven event fields, in the order the parsed-event table lists them.
EVENT_FIELDS = ("user_id", "event_name", "page", "item_url", "order_email", "channel", "order_id")

# The six fields the enrichment and archive jobs parse (no order_id).
ARCHIVE_FIELDS = ("user_id", "event_name", "page", "item_url", "order_email", "channel")

# The three fields the cart-velocity job parses.
CART_FIELDS = ("user_id", "event_name", "item_url")

# The four fields the attribution job parses.
ATTRIBUTION_FIELDS = ("user_id", "order_id", "event_name", "channel")

# Event names the jobs act on, matched exactly and case-sensitively.
VISIT = "visit"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
ORDER_CONFIRMED = "order_confirmed"
CHECKOUT_STARTED = "checkout_started"
RECOGNIZED_EVENTS = (VISIT, ADD_TO_CART, ORDER_CONFIRMED)

# Replacement text for redacted fields and the fraud alert text.
REDACTED = "[Redacted]"
ALERT_TEXT = "potential fraud detected"

# Channel credited when an event carries none, or an order has no earlier visit.
ORGANIC = "organic"

# Width of the text columns of the attribution table.
ATTRIBUTION_COLUMN_WIDTH = 50

# Column order of the enriched event and its JSON value.
ENRICHED_FIELDS = ("user_id", "birthdate", "country_code", "web_user_agent",
                   "event_name", "page", "order_email")

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int")

# The same with the time at which the broker appended the message.
ARRIVED_TOPIC_SCHEMA = TOPIC_SCHEMA + ", arrived_at timestamp"

USERS_SCHEMA = ("id bigint, birthdate date, country_code string, web_user_agent string, "
                "created_at timestamp")


def event_struct_ddl(fields=EVENT_FIELDS) -> str:
    """DDL of the struct a payload is parsed into."""
    return ", ".join(f"{name} string" for name in fields)
