"""Topics used by jobs that depend on specific payload fields. The ingest job accepts any topic."""

EVENT_TOPIC = "app-events"
PAYMENT_TOPIC = "payment-events"
PROFILE_TOPIC = "device-profiles"
CRASH_TOPIC = "crash-reports"
KIOSK_TOPIC = "kiosk-scans"
WALLET_TOPIC = "wallet-moves"
