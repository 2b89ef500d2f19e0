"""The four standard reports and the dashboard tables derived from them."""
