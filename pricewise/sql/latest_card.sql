{_latest}
