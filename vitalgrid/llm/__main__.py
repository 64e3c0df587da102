from vitalgrid.cli import find_jobs_in_modules, main
from vitalgrid.llm import jobs

main(jobs=find_jobs_in_modules([jobs]))
