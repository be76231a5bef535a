"""Jobs that model when, and on which route, customers repurchase."""
