-- order_messages decoded, enriched and validated.
WITH typed_orders AS @include(orders/typed_messages)
FROM @include(orders/verdicts)
