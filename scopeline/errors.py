"""Custom exceptions raised by the library."""


class ContractViolation(ValueError):
    """Raised when data violates a rule that the caller chose to enforce."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"rule '{rule}' is broken {violations} time(s)")
        self.rule = rule
        self.violations = violations


class ConvergenceError(ArithmeticError):
    """Raised when an iterative solver stops making progress."""
