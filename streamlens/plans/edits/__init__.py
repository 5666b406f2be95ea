"""Analytics on user edit activity on collaborative sites."""
