"""Names of the input columns that most operators read."""

SESSION_ID = "website_session_id"
VIEW_ID = "website_pageview_id"
ORDER_ID = "order_id"

CREATED_AT = "created_at"
CREATED_DATE = "created_date"

SOURCE = "utm_source"
CAMPAIGN = "utm_campaign"
CONTENT = "utm_content"
DEVICE = "device_type"
REFERRER = "http_referer"

URL = "pageview_url"
PRICE = "price_cents"
