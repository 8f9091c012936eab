from tableworks.__main__ import available_jobs, main


def test_job_names_resolve():
    jobs = available_jobs()
    assert "best_paying_department" in jobs and "movies.director_ranking" in jobs


def test_list_runs(capsys):
    assert main(["list"]) == 0
    assert "employees.best_paying_department" in capsys.readouterr().out
