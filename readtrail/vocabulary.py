"""Event names, predicates and thresholds shared by the site's reports."""

# Event names as stored by the collector. It uses e-commerce names, which the site reuses for
# its continuing medical education (CME) modules.
PAGE_VIEW = "page_view"
SESSION_START = "session_start"
USER_ENGAGEMENT = "user_engagement"
SCROLL = "scroll"
MODULE_START = "add_to_cart"
PDF_DOWNLOAD = "begin_checkout"
MODULE_COMPLETION = "purchase"
CONTENT_VIEW = "view_item"
CONTENT_LIST_VIEW = "view_item_list"
SITE_SEARCH = "site_search"

# Maps stored event names to the site's domain names, where the two differ.
DOMAIN_EVENT_NAMES = {
    SCROLL: "scroll_depth_75",
    MODULE_START: "cme_module_start",
    PDF_DOWNLOAD: "pdf_download",
    MODULE_COMPLETION: "cme_module_complete",
    CONTENT_VIEW: "content_view",
    CONTENT_LIST_VIEW: "content_list_view",
}

# Null-safe SQL predicates: they evaluate to false, never null, when event_name is null.
IS_PAGE_VIEW = f"(event_name <=> '{PAGE_VIEW}')"
IS_SESSION_START = f"(event_name <=> '{SESSION_START}')"
IS_SCROLL = f"(event_name <=> '{SCROLL}')"
IS_MODULE_START = f"(event_name <=> '{MODULE_START}')"
IS_DOWNLOAD = f"(event_name <=> '{PDF_DOWNLOAD}')"
IS_COMPLETION = f"(event_name <=> '{MODULE_COMPLETION}')"

# Session ids are not unique across users, so a session is identified by this composite key.
SESSION_KEYS = ("user_pseudo_id", "session_id")

# A session is engaged when its active time is strictly above this many milliseconds.
ENGAGEMENT_THRESHOLD_MS = 10_000

# Fallback category or channel when no rule or catalogue entry matches.
OTHER = "Other"
