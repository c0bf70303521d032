"""Payment business logic, implemented as DataFrame transformations."""
