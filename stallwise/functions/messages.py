"""SQL expression builders for customer order notifications."""

from __future__ import annotations

# Message expression for each event type. These reference the order_id and tracking_number columns.
MESSAGE_TEMPLATES = {
    "order_placed": "concat('Your order #', order_id, ' has been placed successfully.')",
    "payment_received": "concat('Payment received for order #', order_id)",
    "shipment_dispatched": "concat('Your order #', order_id, ' has been dispatched. Tracking: ', tracking_number)",
    "order_delivered": "concat('Your order #', order_id, ' has been delivered.')",
}


def notification_columns(event_type: str) -> list[str]:
    """Return the ``event_type`` and ``message`` select expressions for a notification type."""
    return [
        f"'{event_type}' AS event_type",
        f"{MESSAGE_TEMPLATES[event_type]} AS message",
    ]


def extract_order_numbers(message: str) -> str:
    """Extract every complete order number from a message as an array of strings."""
    return f"regexp_extract_all({message}, 'order #(-?[0-9]+)', 1)"


# Select expressions for the notification triggered by an insert into shop_order.
ORDER_PLACED_NOTIFICATION = (
    "order_id",
    "user_id",
    *notification_columns("order_placed"),
    "order_date AS notified_at",
    "false AS is_read",
)
