"""Models fitted to exam marks: scale calibration, prediction and student clustering."""
