"""Deficit round-robin (Shreedhar and Varghese, 1995) over token queues, with random access to the schedule.

In each round every queue is credited its quantum (its share of one window), and the queues take turns to send as
many whole tokens as their credit covers. The unspent fraction is the deficit, which carries over to the next
round. Quanta change only when a queue is exhausted and its share is redistributed, so credit is linear in the
round number within each such phase. A task can therefore compute the deficits left by all earlier windows and
partitions without replaying them. All arithmetic is on integers, so every task gets the same result.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from flightmart.llm.arrays import sequence_indices, concat_ranges

# Credit is fixed-point, in units of 1/16384 of a token, which leaves room for 2**48 tokens per queue.
_FRACTION_BITS = 14


@dataclass(frozen=True, eq=False)
class DeficitRoundRobinSchedule:
    """A schedule of phases, each with its ``first_round`` and a per-queue starting ``credit`` and ``quantum``."""

    totals: np.ndarray
    first_round: np.ndarray
    credit: np.ndarray
    quantum: np.ndarray

    @classmethod
    def plan(cls, totals: np.ndarray, weights: np.ndarray, window: int) -> Self:
        """Build a schedule that drains queues of ``totals`` tokens in proportion to their positive ``weights``."""
        max_credit = totals << _FRACTION_BITS
        credit = np.zeros_like(totals)
        first_round = 0
        phases = []
        while (is_active := credit < max_credit).any():
            shares = weights / weights[is_active].sum()
            quantum = (
                np.where(
                    is_active, np.maximum(shares * (window << _FRACTION_BITS), 1), 0
                )
                .round()
                .astype(np.int64)
            )
            phases.append((first_round, credit, quantum))
            num_rounds = -((credit - max_credit)[is_active] // quantum[is_active]).max()
            first_round = first_round + num_rounds
            credit = np.minimum(credit + num_rounds * quantum, max_credit)
        phases.append((first_round, credit, np.zeros_like(totals)))
        return cls(totals, *map(np.array, zip(*phases)))

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative number of tokens a queue has sent after each given number of rounds."""
        phase = np.searchsorted(self.first_round, rounds, "right") - 1
        credit = (
            self.credit[phase, queue]
            + (rounds - self.first_round[phase]) * self.quantum[phase, queue]
        )
        return np.minimum(credit >> _FRACTION_BITS, self.totals[queue])

    def round_of(self, queue: int, token_indices: np.ndarray) -> np.ndarray:
        """Return the round in which a queue sends each token. Rounds and token indices are zero-based."""
        required_credit = token_indices + 1 << _FRACTION_BITS
        phase = np.searchsorted(self.credit[:, queue], required_credit) - 1
        return (
            self.first_round[phase]
            + (required_credit - 1 - self.credit[phase, queue])
            // self.quantum[phase, queue]
        )

    def turns(
        self, queue: int, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split non-empty token ranges of one queue into runs that are each sent in a single turn.

        Returns:
            For each run: the index of its range, its start in the queue, its length, and its output offset.
        """
        first_rounds = self.round_of(queue, starts)
        counts = self.round_of(queue, ends - 1) - first_rounds + 1
        # A queue whose quantum is under one token skips most rounds, so it is cheaper to enumerate its tokens.
        by_token = counts > ends - starts
        counts = np.where(by_token, ends - starts, counts)
        range_indices = sequence_indices(counts)
        steps = concat_ranges(0, counts)
        rounds = first_rounds[range_indices] + steps
        is_single_token = by_token[range_indices]
        rounds[is_single_token] = self.round_of(
            queue, (starts[range_indices] + steps)[is_single_token]
        )
        run_starts = np.maximum(
            self.sent(queue, rounds), starts[range_indices] + steps * is_single_token
        )
        run_lengths = np.where(
            is_single_token,
            1,
            np.minimum(self.sent(queue, rounds + 1), ends[range_indices]) - run_starts,
        )
        sent_by_others = (
            self.sent(other, rounds + (other < queue))
            for other in range(len(self.totals))
            if other != queue
        )
        return tuple(
            column[run_lengths > 0]
            for column in (
                range_indices,
                run_starts,
                run_lengths,
                sum(sent_by_others, run_starts),
            )
        )
