"""Reading the shop's tables and topics, and the tables the jobs write."""
