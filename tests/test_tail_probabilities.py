"""Tail probabilities against closed forms and numerical integration."""

import math

import numpy as np
import pytest

from sparkpulse.functions import distributions as D


@pytest.mark.parametrize("t", [0.0, 0.3, 2.5, 40.0, 1e5])
def test_student_t_closed_forms(t):
    assert D.t_sf(t, 1) == pytest.approx(0.5 - math.atan(t) / math.pi, rel=1e-9, abs=1e-16)
    assert D.t_two_sided(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-5, abs=1e-11)
    assert D.t_sf(-t, 7) == pytest.approx(1 - D.t_sf(t, 7), rel=1e-12)


@pytest.mark.parametrize("x", [0.01, 1.0, 3.84, 60.0, 700.0])
def test_chi_square_closed_forms(x):
    assert D.chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-10)
    assert D.chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12)
    assert D.chi2_sf(x, 6) == pytest.approx(math.exp(-x / 2) * (1 + x / 2 + x * x / 8), rel=1e-10)


@pytest.mark.parametrize("a,b", [(0.7, 3.0), (2.0, 2.0), (30.0, 400.0), (5e5, 0.5), (2e4, 3e4)])
def test_incomplete_beta_by_integration(a, b):
    mean, sd = a / (a + b), math.sqrt(a * b / (a + b) ** 2 / (a + b + 1))
    for x in (mean - sd, mean, mean + sd / 2):
        # with v = log(u / (1 - u)) the integrand is smooth at both ends
        end = math.log(x / (1 - x))
        v = np.linspace(end - 40 / math.sqrt(min(a, b)), end, 1_000_001)
        log = a * -np.logaddexp(0, -v) + b * -np.logaddexp(0, v) - (math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))
        assert D.betainc(a, b, x) == pytest.approx(np.trapezoid(np.exp(log), v), rel=1e-6)


def test_large_samples_approach_the_normal_law():
    for z in (0.5, 1.96, 6.0):
        assert D.t_sf(z, 1e8) == pytest.approx(D.norm_sf(z), rel=1e-5)
    assert D.chi2_sf(1e6 + 2 * math.sqrt(2e6), 1e6) == pytest.approx(D.norm_sf(2), rel=1e-2)
    assert D.f_sf(3.0, 1, 25) == pytest.approx(D.t_two_sided(math.sqrt(3.0), 25), rel=1e-10)
