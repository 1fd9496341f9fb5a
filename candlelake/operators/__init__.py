"""DataFrame-to-DataFrame jobs. Inputs are typed tables; nothing is collected."""
