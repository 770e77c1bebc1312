"""Shop-specific constants: page URLs, tracking tags and A/B test periods."""

from footfall.functions.calendar import Period
from footfall.functions.steps import Step
from footfall.operators.channels import ChannelRule

# Page URLs.
HOME = "/home"
LANDER_1 = "/lander-1"
LANDER_2 = "/lander-2"
PRODUCTS = "/products"
MAIN_PRODUCT = "/the-original-mr-fuzzy"
CART = "/cart"
SHIPPING = "/shipping"
BILLING = "/billing"
BILLING_2 = "/billing-2"
THANK_YOU = "/thank-you-for-your-order"
SEARCH_PREFIX = "/search?q="

# Checkout funnel steps, from the product list to the order confirmation.
CHECKOUT = (
    Step("products", PRODUCTS),
    Step("mrfuzzy", MAIN_PRODUCT),
    Step("cart", CART),
    Step("shipping", SHIPPING),
    Step("billing", BILLING),
    Step("thankyou", THANK_YOU),
)

# Tracking tag values.
GSEARCH = "gsearch"
BSEARCH = "bsearch"
NONBRAND = "nonbrand"
BRAND = "brand"
MOBILE = "mobile"
DESKTOP = "desktop"

PAID_SEARCH = {"utm_source": GSEARCH, "utm_campaign": NONBRAND}

# Default channel groups; the first matching rule takes precedence.
CHANNEL_RULES = (
    ChannelRule("organic_search", source=None, referrer="https://www.gsearch.example"),
    ChannelRule("organic_search", source=None, referrer="https://www.bsearch.example"),
    ChannelRule("paid_nonbrand", campaign=NONBRAND),
    ChannelRule("paid_brand", campaign=BRAND),
    ChannelRule("direct_type_in", source=None, referrer=None),
)

# A/B tests: the first landing page vs. the home page, and the new vs. the original billing page.
LANDER_TEST_PERIOD = Period("2012-06-19", "2012-07-28")
LANDER_TEST_PAGES = (HOME, LANDER_1)
BILLING_TEST_PERIOD = Period("2012-09-10", "2012-11-10")
