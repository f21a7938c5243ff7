"""Column-level building blocks: text, XML, dates, browser rule, audit columns and masking."""
