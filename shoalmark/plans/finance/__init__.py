"""Investment returns for accounts with irregularly timed cash flows."""
