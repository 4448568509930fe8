from choicespark.cli import get_module_jobs, main
from choicespark.llm import jobs

if __name__ == "__main__":
    main(offered=get_module_jobs(jobs))
