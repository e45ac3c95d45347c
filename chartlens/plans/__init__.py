"""Jobs that wire sources through operators, and their durable outputs."""
